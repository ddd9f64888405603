"""Finds licence notices in text by diagonal voting.

Each rolling sequence of ``GRAM`` words of a document is joined by its hash to the
places where licence templates have it. A copied template shows as many hits with
the same offset between document and template, one diagonal. Hits are counted by
diagonal, neighbouring diagonals (words put in or left out) are merged, and a span
is accepted if enough of its template is there. Short phrases must match in full.
Where notices of different licences overlap, the one with the highest share counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emocascade.llm.gram_filter import filter_table, passes
from emocascade.llm.storage import stored
from emocascade.llm.text_arrays import FOLDED_VALUES, LETTER_WORD, find_words, gram_hashes, text_slices, word_hashes
from emocascade.sources.tables import read_table

GRAM = 3
#: Words that can be missing or added between two parts of one notice.
MERGE_WORDS = 4
#: Share of a template's word sequences that a span of it needs.
LEAST_SHARE = 0.4


class Template(NamedTuple):
    label: str
    text: str
    exact: bool = False


#: Phrases that name a licence, then sentences of licence texts.
PHRASES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
)
TEMPLATES = (
    *PHRASES,
    Template("gpl", "licensed under the gnu general public license version"),
    Template("lgpl", "licensed under the gnu lesser general public license version"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
)


def _grams(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By slice: its first row, word counts, and the row, place and hash of each word sequence."""
    for part in text_slices(text):
        words = find_words(part, LETTER_WORD)
        at, hashes = gram_hashes(word_hashes(part, words, FOLDED_VALUES), words.bounds, GRAM)
        row = np.searchsorted(words.bounds, at, "right") - 1
        yield part.lo, np.diff(words.bounds), row, at - words.bounds[row], hashes


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """``(hash, template, place, size, label, exact)`` of each word sequence of the templates."""
    rows = []
    for _, _, row, place, hashes in _grams(pa.array([t.text for t in templates])):
        sizes = np.bincount(row, minlength=len(templates))
        for i, at, value in zip(row.tolist(), place.tolist(), hashes.view(np.int64).tolist()):
            rows.append((value, i, at, int(sizes[i]), templates[i].label, templates[i].exact))
    return spark.createDataFrame(rows, "hash long, template int, place int, size int, label string, exact boolean")


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``(doc_id, n_words, spans)`` for every row of ``docs``.

    A span has ``label``, ``exact``, ``first`` and ``last`` (its outer words, from 0)
    and ``share``, the part of the template that is there. A-Z count as a-z; words are
    runs of ASCII letters, digits and all characters beyond ASCII. NULL and empty texts
    have no words and no spans; repeated rows have equal results. Templates need
    ``GRAM`` words at least. Other columns are not used.
    """
    spark = docs.sparkSession
    table = template_grams(spark, templates)
    bits = spark.sparkContext.broadcast(filter_table(table))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, n_words, row, place, hashes in _grams(batch.column("text")):
                hit = np.flatnonzero(passes(bits.value, hashes))
                ends = np.concatenate(([0], np.cumsum(np.bincount(row[hit], minlength=len(n_words))))).astype(np.int32)
                grams = pa.StructArray.from_arrays(
                    [pa.array(place[hit].astype(np.int32)), pa.array(hashes[hit].view(np.int64))], names=["at", "hash"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(lo, len(n_words)),
                        pa.array(n_words),
                        pa.ListArray.from_arrays(pa.array(ends), grams),
                    ],
                    names=["doc_id", "n_words", "grams"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, grams array<struct<at: int, hash: long>>"
    scanned = stored(docs.select("doc_id", "text").mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()))

    votes = (
        scanned.select("row", F.inline("grams"))
        .join(table, "hash")
        .groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.min("at").alias("first"),
            (F.max("at") + GRAM - 1).alias("last"),
            *(F.first(c).alias(c) for c in ("size", "label", "exact")),
        )
    )
    # The rows of one window are the diagonals of one template in one document.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(along) > MERGE_WORDS)
    spans = (
        votes.withColumn("notice", F.sum(gap.cast("int")).over(along))
        .groupBy("row", "template", "notice")
        .agg(
            *(F.first(c).alias(c) for c in ("label", "exact", "size")),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("hits").alias("hits"),
        )
        .withColumn("share", F.least(F.col("hits") / F.col("size"), F.lit(1.0)))
        .where(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last", "label", "exact", "share"))).alias("spans"))
    )

    def outdone(span: F.Column) -> F.Column:
        def better(other: F.Column) -> F.Column:
            overlap = (other["first"] <= span["last"]) & (other["last"] >= span["first"])
            return overlap & ~other["exact"] & (other["label"] != span["label"]) & (other["share"] > span["share"])

        return ~span["exact"] & F.exists("spans", better)

    spans = spans.withColumn("spans", F.filter("spans", lambda span: ~outdone(span)))
    return scanned.join(spans, "row", "left").select("doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, where licence phrases stand, and all licences found."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["exact"])

    def labels(spans: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first"]).cast("long").alias("first_word"),
        F.array_max(base["first"]).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["share"]), F.lit(0.0)).alias("score"),
    )
