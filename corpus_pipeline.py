"""Prepares a text corpus for training: a chain of stages over one documents table.

Each stage is ``(name, function)``. A function takes the session, the documents left
so far and the folder of the other tables, and returns the documents it keeps;
``run`` writes each stage's result as Parquet and hands on what it reads back.

Every stage keeps the columns that it gets, whatever their names. Documents with a NULL
or empty text count as texts without words. Of repeated rows one stays, since
they are near-duplicates. Without documents, all stages return an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.llm.decontamination import drop_leaks
from emocascade.llm.quality_classifier import KEEP_SCORE, fit_quality
from emocascade.llm.secret_scan import redact_secrets
from emocascade.llm.simhash_dedup import keep_one_per_group
from emocascade.llm.source_mixing import take_mix
from emocascade.llm.storage import free_name, stored
from emocascade.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    score = free_name(docs)
    scored = fit_quality(docs, read_table(spark, tables_dir, "labels")).score(docs, score)
    return scored.where(F.col(score) >= KEEP_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each SimHash group."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that copy a benchmark item."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the texts; ``n_chars`` follows, if there is one."""
    masked = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, with ``copies``, how often to repeat each."""
    return take_mix(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
