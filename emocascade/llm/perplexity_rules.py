"""Quality rules for text: counts of bad signs, and perplexity under an n-gram model.

The model predicts each byte from the five before it, with modified Kneser-Ney
smoothing, one model per language. Spark counts the n-grams of all documents and
smooths them as tables, so the model grows with the corpus. It is dealt by hash into
shards of bounded size, sorted arrays of n-grams with their probabilities, and the
documents are scored with one shard after the other.
Each occurrence is scored as if the corpus did not hold it; otherwise odd texts would
predict themselves.

Perplexity is taken per word, not per byte: marks repeated after every word soon become
predictable bytes, but each word still costs more than in plain text. Only words with a
letter or digit count, so marks between words add to the cost and not to the words.
A document fails if its perplexity lies outside its language's band, which is taken
from how perplexity is spread over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emocascade.llm.storage import stored
from emocascade.llm.text_arrays import LETTER_WORD, SPACED_WORD, TextSlice, find_words, gram_hashes, mix, text_slices, word_hashes
from emocascade.sources.tables import read_table

#: Bytes of an n-gram; six and the language's number fit a 64-bit integer.
ORDER = 6
#: N-grams of the model that are broadcast at once, about.
SHARD_GRAMS = 4_000_000
#: N-grams that a task collects before it adds up equal ones.
MERGE_GRAMS = 1_000_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: How far the band reaches beyond the median, in distances from the median to the quartile on that side.
#: Text that resembles other documents is predictable without being bad, so the lower limit is farther away.
BAND_BELOW = 10.0
BAND_ABOVE = 5.0

_MARKS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lettered long"


def language_number(lang: F.Column) -> F.Column:
    """A number under 2**15 for each code of two or three letters; 0 for NULL and anything else."""
    code = F.regexp_extract(F.lower(F.coalesce(lang, F.lit(""))), "^([a-z]{2,3})([^a-z]|$)", 1)
    letters = [F.greatest(F.lit(0), F.ascii(F.substring(code, k, 1)) - 96) for k in (1, 2, 3)]
    return ((letters[0] * 27 + letters[1]) * 27 + letters[2]).cast("int")


def _grams(part: TextSlice, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, n-gram)`` of every ``ORDER`` bytes that lie in one text; the language stands above the bytes."""
    count = max(0, len(part.data) - ORDER + 1)
    row = np.repeat(np.arange(part.hi - part.lo), np.diff(part.offsets))
    grams = language[part.lo : part.hi].astype(np.int64)[row[:count]]
    for k in range(ORDER):
        grams <<= 8
        grams |= part.data[k : k + count]
    inside = row[:count] == row[len(row) - count :]
    return row[:count][inside], grams[inside]


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(gram, n)`` over all of ``docs`` (``language, text``)."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, n = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        first = np.flatnonzero(np.diff(grams, prepend=-1))
        return grams[first], np.add.reduceat(n[order], first) if len(first) else n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            language = batch.column("language").to_numpy()
            for part in text_slices(batch.column("text")):
                parts.append(np.unique(_grams(part, language)[1], return_counts=True))
                if sum(len(grams) for grams, _ in parts) > 2 * len(parts[0][0]) + MERGE_GRAMS:
                    parts = [merged(parts)]
                if len(parts[0][0]) > SHARD_GRAMS:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged(parts)], names=["gram", "n"])
                    parts = []
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged(parts)], names=["gram", "n"])

    counts = docs.select("language", "text").mapInArrow(count, "gram long, n long")
    return counts.groupBy("gram").agg(F.sum("n").alias("n"))


def _suffix(size: int) -> F.Column:
    """The last ``size`` bytes of an n-gram, with its language."""
    return F.col("gram").bitwiseAND(F.lit(0x7FFF << 8 * ORDER | (1 << 8 * size) - 1))


def _discounts(counts: DataFrame) -> DataFrame:
    """``(language, off)``: what to take off counts of 0, 1, 2, and 3 or more, from how many n-grams occur 1 to 4 times."""
    times = [F.greatest(F.lit(1), F.count_if(F.col("n") == k)) for k in (1, 2, 3, 4)]
    found = counts.groupBy(F.shiftright("gram", 8 * ORDER).alias("language")).agg(*(t.alias(f"n{k}") for k, t in enumerate(times, 1)))
    y = F.expr("n1 / (n1 + 2 * n2)")
    off = [k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}") for k in (1, 2, 3)]
    return found.select("language", F.array(F.lit(0.0), *(F.greatest(F.lit(0.05), F.least(F.lit(float(k)), x)) for k, x in enumerate(off, 1))).alias("off"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``(gram, p, p_without)`` from ``(gram, n)``: the last byte's probability after the others.

    ``p_without`` is what it would be if the n-gram occurred once less. Shorter n-grams
    count the different bytes before them.
    """
    levels = [counts]
    for size in range(ORDER - 1, 0, -1):
        levels.append(stored(levels[-1].groupBy(_suffix(size).alias("gram")).agg(F.count(F.lit(1)).alias("n"))))
    # The rows of one window are the bytes that follow one context, 256 at most.
    context = Window.partitionBy(F.shiftright("gram", 8))
    lower = None
    for size, level in enumerate(reversed(levels), 1):
        off = lambda n: F.col("off")[F.least(n, F.lit(3)).cast("int")]
        rows = (
            level.withColumn("language", F.shiftright("gram", 8 * ORDER))
            .join(F.broadcast(_discounts(level)), "language")
            .select("gram", "n", off(F.col("n")).alias("less"), off(F.col("n") - 1).alias("less_without"))
            .withColumns({"total": F.sum("n").over(context), "rest": F.sum("less").over(context)})
        )
        if lower is None:
            rows = rows.withColumns({"low": F.lit(1 / 256), "low_without": F.lit(1 / 256)})
        else:
            rows = rows.withColumn("suffix", _suffix(size - 1)).join(
                lower.select(F.col("gram").alias("suffix"), F.col("p").alias("low"), F.col("p_without").alias("low_without")), "suffix"
            )
        rows = rows.withColumn("low_without", F.when(F.col("n") == 1, F.col("low_without")).otherwise(F.col("low")))
        without = F.expr("(n - 1 - less_without + (rest - less + less_without) * low_without) / (total - 1)")
        lower = stored(
            rows.select(
                "gram",
                F.expr("(n - less + rest * low) / total").alias("p"),
                F.when(F.col("total") > 1, without).otherwise(F.col("low_without")).alias("p_without"),
            )
        )
    return lower


def text_costs(docs: DataFrame) -> DataFrame:
    """``(row_key, cost)`` for each different row of ``docs`` (``row_key, language, text``).

    The cost is the negative log probability of all n-grams of the text.
    """
    counts = stored(count_ngrams(docs))
    model = kneser_ney(counts)
    n_shards = max(1, -(-counts.count() // SHARD_GRAMS))
    scored = None
    for shard in range(n_shards):
        own = model.where(F.pmod(F.xxhash64("gram"), F.lit(n_shards)) == shard)
        table = own.select("gram", F.log("p_without").cast("float").alias("log_p")).toArrow().sort_by("gram")
        arrays = docs.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("gram", "log_p")))
        part = stored(docs.select("row_key", _shard_scores(arrays)("text", "language").alias("score")))
        arrays.unpersist()
        scored = part if scored is None else scored.union(part)
    # Repeated rows have equal scores, one for each shard.
    return scored.groupBy("row_key").agg((-F.sum("score") * n_shards / F.count(F.lit(1))).alias("cost"))


def _shard_scores(arrays):
    """A function of text and language: the part of the log probability that one shard's n-grams give."""

    @F.arrow_udf("double")
    def score(text: pa.Array, language: pa.Array) -> pa.Array:
        known, log_p = arrays.value
        out, numbers = np.zeros(len(text)), language.to_numpy()
        for part in text_slices(text):
            row, grams = _grams(part, numbers)
            if len(known) and len(grams):
                found, which = np.unique(grams, return_inverse=True)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                values = np.where(known[at] == found, log_p[at], 0)[which]
                out[part.lo : part.hi] = np.bincount(row, values, part.hi - part.lo)
        return pa.array(out)

    return score


def text_statistics(text: pa.Array) -> dict[str, np.ndarray]:
    """The columns of ``STATISTICS`` for each text."""
    names = [field.split()[0] for field in STATISTICS.split(", ")]
    out = {name: np.zeros(len(text), np.int64) for name in names}
    for part in text_slices(text):
        rows, n_rows = slice(part.lo, part.hi), part.hi - part.lo
        words = find_words(part, SPACED_WORD)
        hashes = word_hashes(part, words)
        out["n_words"][rows] = np.diff(words.bounds)

        def total(marks: np.ndarray, offsets: np.ndarray = part.offsets) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[offsets])

        out["word_chars"][rows] = total(SPACED_WORD[part.data] & ((part.data & 0xC0) != 0x80))
        out["n_symbols"][rows] = total(_MARKS[part.data])
        letters = np.concatenate(([0], np.cumsum(LETTER_WORD[part.data])))
        out["n_lettered"][rows] = total(letters[words.ends] > letters[words.starts], words.bounds)

        at, windows = gram_hashes(hashes, words.bounds, 3)
        row = np.searchsorted(words.bounds, at, "right") - 1
        _, same, times = np.unique(mix(row.astype(np.uint64)) ^ windows, return_inverse=True, return_counts=True)
        repeated = np.zeros(len(hashes), bool)
        for k in range(3):
            repeated[at[times[same] > 1] + k] = True
        out["n_repeat_words"][rows] = total(repeated, words.bounds)

        data = part.data.tobytes()
        for i in range(n_rows):
            lines = data[part.offsets[i] : part.offsets[i + 1]].split(b"\n")
            if len(lines) > 1:
                full = [line for line in lines if line.strip(b" \t\n\v\f\r")]
                out["n_dup_lines"][part.lo + i] = len(full) - len(set(full))
    return out


def apply_rules(docs: DataFrame) -> DataFrame:
    """``(doc_id, ...STATISTICS, log_perplexity, base_failed, kept)`` for every row of ``docs`` (``doc_id, text, lang``).

    ``base_failed``: under ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` percent of
    the words in repeated windows of three. ``kept``: neither that nor outside the band of
    perplexity. ``n_lettered`` counts the words with a letter or digit, by which
    ``log_perplexity`` is taken; where a script sets no spaces between words, the band is wide. NULL and empty texts have counts of 0 and fail. Rows without a known
    language share a model. Repeated rows have equal results. Other columns are not used.
    """

    @F.arrow_udf(f"struct<{STATISTICS}>")
    def measure(text: pa.Array) -> pa.Array:
        found = text_statistics(text)
        return pa.StructArray.from_arrays([pa.array(v) for v in found.values()], names=list(found))

    keyed = docs.select("doc_id", "text", language_number(F.col("lang")).alias("language"))
    keyed = keyed.withColumn("row_key", F.xxhash64("doc_id", "text", "language"))
    statistics = keyed.select("doc_id", "language", "row_key", measure("text").alias("m")).select("doc_id", "language", "row_key", "m.*")
    per_word = F.col("cost") / F.greatest(F.lit(1), F.col("n_lettered"))
    measured = stored(
        statistics.join(text_costs(keyed), "row_key").withColumn("log_perplexity", per_word).drop("row_key", "cost")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    spread = (
        measured.where(~base_failed)
        .groupBy("language")
        .agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 1000).alias("q"))
        .select(
            "language",
            (F.col("q")[1] - BAND_BELOW * (F.col("q")[1] - F.col("q")[0]) - 0.01).alias("low"),
            (F.col("q")[1] + BAND_ABOVE * (F.col("q")[2] - F.col("q")[1]) + 0.01).alias("high"),
        )
    )
    inside = F.col("log_perplexity").between(F.col("low"), F.col("high"))
    return (
        measured.join(F.broadcast(spread), "language", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .drop("language", "low", "high")
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, perplexity and verdict for every document."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
