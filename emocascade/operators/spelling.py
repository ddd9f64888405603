"""Finds known words that are one typing error away from unknown ones.

Two words that differ by one inserted, deleted or replaced character have a form in
common: the words themselves, or what is left after deleting one character. An index
of such forms therefore finds all candidates with one join on equality, and the edit
distance settles them. Swapped neighbours are found by swapping the unknown word's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _each_place(word: str, last: str, form: str) -> str:
    """SQL for the hashes of ``form`` at each place ``i`` of ``word`` up to ``last``."""
    return f"transform(sequence(1, greatest({last}, 1)), i -> xxhash64({form}))".replace("word", word)


def _shorter(word: str) -> str:
    return _each_place(word, "length(word)", "concat(substring(word, 1, i - 1), substring(word, i + 1))")


def _swapped(word: str) -> str:
    swap = "concat(substring(word, 1, i - 1), substring(word, i + 1, 1), substring(word, i, 1), substring(word, i + 2))"
    return _each_place(word, "length(word) - 1", swap)


def _forms(word: str) -> Column:
    return F.explode(F.expr(f"array_distinct(array_append({_shorter(word)}, xxhash64({word})))")).alias("form")


def _is_swap(a: str, b: str) -> Column:
    """Whether two words of one length differ by two swapped neighbours: the first difference decides."""
    at = f"aggregate(sequence(1, length({a})), 0, (at, i) -> if(at = 0 AND substring({a}, i, 1) <> substring({b}, i, 1), i, at))"
    swap = f"concat(substring({a}, 1, at - 1), substring({a}, at + 1, 1), substring({a}, at, 1), substring({a}, at + 2))"
    return F.expr(f"exists(array({at}), at -> at > 0 AND {swap} = {b})")


def spelling_suggestions(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``(word, suggestions)`` for every row of ``unknown`` (``word``), from ``known`` (``word, n_docs``).

    Suggestions are all known words one error away: a character inserted, deleted or
    replaced, or two neighbours swapped. The words of most documents come first, ties
    are in code point order. A character is a code point. The words of each table must be distinct.
    """
    words = known.select(F.col("word").alias("known"), "n_docs")
    typed = unknown.select("word")
    close = typed.select("word", _forms("word")).join(words.select("*", _forms("known")), "form")
    close = close.where(F.levenshtein("word", "known", 1) == 1)
    swaps = typed.where(F.length("word") > 1).select("word", F.explode(F.expr(f"array_distinct({_swapped('word')})")).alias("form"))
    swapped = swaps.join(words.withColumn("form", F.xxhash64("known")), "form").where(_is_swap("word", "known"))
    found = close.unionByName(swapped).groupBy("word").agg(
        F.array_sort(F.collect_set(F.struct((-F.col("n_docs")).alias("order"), "known"))).alias("found")
    )
    suggestions = F.coalesce(F.transform("found", lambda s: s["known"]), F.array().cast("array<string>"))
    return unknown.join(found, "word", "left").select(*unknown.columns, suggestions.alias("suggestions"))
