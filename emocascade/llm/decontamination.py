"""Finds benchmark items that leaked into training text.

Seeds are rare. A word n-gram that few items hold is a seed by itself. One that many
items hold, such as the opening of a question, would pair every text with every
item; it only counts together with a rare word of the item nearby. No copy is lost by
that: a leak has at least ``least_matches`` of the item's words, so it has one of the
rarest, if all but ``least_matches - 1`` words are taken for rare.

Around hits, passages are cut out of the documents and paired with the items that they
share a seed with. A bound from the words in common drops pairs that cannot leak. A
Smith-Waterman alignment of words scores the others, so copies count even if words
were changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emocascade.llm.gram_filter import filter_table, passes
from emocascade.llm.storage import free_name, stored
from emocascade.llm.text_arrays import FOLDED_VALUES, LETTER_WORD, find_words, gram_hashes, text_slices, word_hashes
from emocascade.sources.tables import read_table

GRAM = 4
#: An n-gram of more items than this needs a rare word beside it.
RARE_ITEMS = 10
#: Words around a hit that belong to its passage.
MARGIN = 40
#: A pair leaks if its score is this share of the item's words, or this many words.
LEAST_SHARE = 0.5
LEAST_WORDS = 25


def word_values(text: pa.Array) -> list[np.ndarray]:
    """The hashes of each text's words, A-Z as a-z."""
    found = []
    for part in text_slices(text):
        words = find_words(part, LETTER_WORD)
        found += np.split(word_hashes(part, words, FOLDED_VALUES), words.bounds[1:-1])
    return found


def align(passage: np.ndarray, item: np.ndarray) -> int:
    """The best local alignment: 1 for equal words, -1 for a changed, added or missing one."""
    steps = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        # A run of added words costs 1 each: the best start to the left, less the way.
        row = np.maximum.accumulate(new + steps) - steps
        best = max(best, int(row.max()))
    return best


def highest_score(passage: np.ndarray, item: np.ndarray) -> int:
    """No alignment scores more: in the part of the item that it covers, words not in the passage cost 1 each."""
    sums = np.concatenate(([0], np.cumsum(np.where(np.isin(item, passage), 1, -1))))
    return int((sums - np.minimum.accumulate(sums)).max())


def leak_score(passage: np.ndarray, item: np.ndarray) -> int:
    """The alignment's score, or 0 if it cannot reach a limit."""
    return align(passage, item) if highest_score(passage, item) >= min(LEAST_SHARE * len(item), LEAST_WORDS) else 0


def _item_words(items: DataFrame) -> DataFrame:
    """``(item, at, word, gram)``: the hash of each word, and of the n-gram it begins, if it begins one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = find_words(part, LETTER_WORD)
                hashes = word_hashes(part, words, FOLDED_VALUES)
                at, grams = gram_hashes(hashes, words.bounds, GRAM)
                row = np.repeat(np.arange(part.hi - part.lo), np.diff(words.bounds))
                begun, own = np.zeros(len(hashes), np.uint64), np.ones(len(hashes), bool)
                begun[at], own[at] = grams, False
                columns = [
                    batch.column("item").take(pa.array(part.lo + row)),
                    pa.array((np.arange(len(hashes)) - words.bounds[row]).astype(np.int32)),
                    pa.array(hashes.view(np.int64)),
                    pa.array(begun.view(np.int64), mask=own),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["item", "at", "word", "gram"])

    return items.select("item", "text").mapInArrow(scan, "item long, at int, word long, gram long")


def least_matches(n_words: F.Column) -> F.Column:
    """How many words of an item of ``n_words`` each of its leaks has, at least."""
    return F.ceil(F.least(LEAST_SHARE * n_words, F.lit(LEAST_WORDS)))


class Seeds(NamedTuple):
    """What to look for in documents.

    ``grams`` (``hash``) are the n-grams of all items, ``common`` those of many items, and
    ``keys`` (``hash, item``) form the pairs. The longest item has ``longest`` words.
    """

    grams: DataFrame
    common: DataFrame
    keys: DataFrame
    longest: int


def find_seeds(items: DataFrame, rare_items: int = RARE_ITEMS) -> Seeds:
    """The seeds of ``items`` (``item, text``): rare n-grams, and common ones joined with a rare word."""
    words = stored(_item_words(items))
    grams = words.where("gram IS NOT NULL").select(F.col("gram").alias("hash"), "item").distinct()
    counts = stored(grams.groupBy("hash").agg((F.count(F.lit(1)) > rare_items).alias("common")))
    grams = stored(grams.join(counts, "hash"))
    frequency = words.groupBy("word").agg(F.count_distinct("item").alias("items"))
    # The rows of one window are the words of one item.
    own = Window.partitionBy("item")
    ranked = (
        words.join(grams.where("common").select("item").distinct(), "item", "left_semi")
        .join(frequency, "word")
        .withColumn("rank", F.row_number().over(own.orderBy("items", "word", "at")))
        .withColumn("n_words", F.count(F.lit(1)).over(own))
    )
    rare = ranked.where(F.col("rank") <= F.col("n_words") - least_matches(F.col("n_words")) + 1).select("item", "word").distinct()
    paired = grams.where("common").join(rare, "item").select(F.col("hash").bitwiseXOR(F.col("word")).alias("hash"), "item")
    keys = grams.where("NOT common").select("hash", "item").union(paired)
    longest = words.agg(F.max("at")).first()[0]
    return Seeds(counts.select("hash"), counts.where("common").select("hash"), stored(keys), 1 + (longest or 0))


def find_passages(docs: DataFrame, seeds: Seeds) -> DataFrame:
    """``(doc_id, text_key, first, passage, hashes)``: parts of documents around possible seeds, and those seeds.

    A leak spans less than twice as many words as its item, which is how far a common
    n-gram's rare word can be.
    """
    reach = 2 * seeds.longest
    tables = docs.sparkSession.sparkContext.broadcast([filter_table(x) for x in (seeds.grams, seeds.common, seeds.keys)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_grams, common, keys = tables.value
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = find_words(part, LETTER_WORD)
                values = word_hashes(part, words, FOLDED_VALUES)
                at, hashes = gram_hashes(values, words.bounds, GRAM)
                hit = np.flatnonzero(passes(all_grams, hashes))
                at, hashes = at[hit], hashes[hit]
                row = np.searchsorted(words.bounds, at, "right") - 1
                is_new = (np.diff(at, prepend=-(1 << 40)) > 2 * MARGIN) | (np.diff(row, prepend=-1) > 0)
                new = np.flatnonzero(is_new)
                last = np.append(new[1:], len(at)) - 1 if len(new) else new
                first_word = np.maximum(at[new] - MARGIN, words.bounds[row[new]])
                end_word = np.minimum(at[last] + GRAM + MARGIN, words.bounds[row[new] + 1])

                passage = np.cumsum(is_new) - 1
                single = passes(keys, hashes)
                owners, found = [passage[single]], [hashes[single]]
                for k in np.flatnonzero(passes(common, hashes)):
                    own = passage[k]
                    near = values[max(first_word[own], at[k] - reach) : min(end_word[own], at[k] + reach)]
                    pairs = hashes[k] ^ near
                    found.append(pairs[passes(keys, pairs)])
                    owners.append(np.full(len(found[-1]), own))
                owners, found = np.concatenate(owners), np.concatenate(found)
                order = np.argsort(owners, kind="stable")
                seeded, starts = np.unique(owners[order], return_index=True)

                data = part.data.tobytes()
                first_word, end_word, row = first_word[seeded], end_word[seeded], row[new][seeded]
                texts = [data[a:b].decode() for a, b in zip(words.starts[first_word], words.ends[end_word - 1])]
                own = pa.array(part.lo + row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(own),
                        batch.column("text_key").take(own),
                        pa.array((first_word - words.bounds[row]).astype(np.int32)),
                        pa.array(texts, pa.string()),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(starts, len(found)).astype(np.int32)), pa.array(found[order].view(np.int64))
                        ),
                    ],
                    names=["doc_id", "text_key", "first", "passage", "hashes"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, text_key long, first int, passage string, hashes array<long>"
    return docs.select("doc_id", _text_key().alias("text_key"), "text").mapInArrow(scan, schema)


def pair_up(passages: DataFrame, seeds: Seeds) -> DataFrame:
    """``(place, item)``: each passage with the items that it shares a seed with."""
    hits = passages.select("place", F.explode(F.array_distinct("hashes")).alias("hash"))
    return hits.join(seeds.keys, "hash").select("place", "item").distinct()


def _text_key() -> F.Column:
    return F.xxhash64("doc_id", "text")


def _item_key() -> F.Column:
    return F.xxhash64("text").alias("item")


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    # Repeated items are searched once.
    items = stored(benchmark.select(_item_key(), "text").where("text IS NOT NULL").distinct())
    seeds = find_seeds(items)
    passages = stored(find_passages(docs, seeds).withColumn("place", F.monotonically_increasing_id()))
    pairs = pair_up(passages, seeds)

    @F.arrow_udf("struct<score: int, words: int>")
    def alignment(passage: pa.Array, item: pa.Array) -> pa.Array:
        sides = list(zip(word_values(passage), word_values(item)))
        scores = [pa.array(x, pa.int32()) for x in ([leak_score(a, b) for a, b in sides], [len(b) for _, b in sides])]
        return pa.StructArray.from_arrays(scores, names=["score", "words"])

    scored = (
        pairs.join(passages.drop("hashes"), "place")
        .join(items, "item")
        .withColumn("found", alignment("passage", "text"))
        .withColumn("share", F.col("found.score") / F.col("found.words"))
    )
    return scored.where((F.col("share") >= LEAST_SHARE) | (F.col("found.score") >= LEAST_WORDS))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, share, first_word, passage)``: parts of documents that copy an item.

    ``share`` is the alignment's score by the item's length, 1 for an exact copy.
    ``benchmark`` holds ``item_id, text``; items under ``GRAM`` words are not searched,
    and repeated items each get their rows. NULL and empty texts hold no leaks; repeated
    documents each have theirs. Other columns are not used.
    """
    found = _leaks(docs, benchmark).join(benchmark.select("item_id", _item_key()), "item")
    return found.select("doc_id", "item_id", "share", F.col("first").alias("first_word"), "passage")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that copy a benchmark item.

    Texts that are NULL, empty or too short to copy one stay, and so do repeated rows of clean texts.
    """
    key = free_name(docs)
    leaking = _leaks(docs, benchmark).select(F.col("text_key").alias(key)).distinct()
    return docs.withColumn(key, _text_key()).join(leaking, key, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the documents that copies a benchmark item, edited or not."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
