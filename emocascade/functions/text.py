"""Column expressions that turn text into words, terms and term counts.

Everything here is a built-in Spark expression, evaluated map-side inside
the JVM: no Python UDF and no shuffle. The word array is projected as its
own column first (:func:`with_terms`), so the n-gram expressions, which
reference it several times, read it instead of re-running the regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, digits and underscore,
# optionally extended by one ASCII apostrophe and a second run.
WORD_PATTERN = r"[\p{L}\p{N}_]+(?:'[\p{L}\p{N}_]+)?"

NGRAM_MODES = ("shifted", "complete")


def words(text: Column) -> Column:
    """Lower-cased word tokens of ``text`` in text order; NULL text has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0)


def _pairs(w: str, pairs: Column) -> Column:
    """Space-joined pairs ``w[k] w[k+1]`` for k = 1 .. pairs."""
    n = F.greatest(pairs, F.lit(0))
    return F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def shifted_terms(w: str) -> Column:
    """Terms as the classifier trains and scores them, from word column ``w``.

    The words, then for two or more words the empty term ``''`` followed by
    the bigrams of all pairs but the last: ``n`` words give ``2n - 1`` terms.
    """
    n = F.size(w)
    return F.when(n >= 2, F.concat(F.col(w), F.array(F.lit("")), _pairs(w, n - 2))).otherwise(F.col(w))


def complete_terms(w: str) -> Column:
    """The words followed by every consecutive word pair (no empty term)."""
    n = F.size(w)
    return F.when(n >= 2, F.concat(F.col(w), _pairs(w, n - 1))).otherwise(F.col(w))


def phrases(w: str, n: int) -> Column:
    """Every run of 1 to ``n`` consecutive words of column ``w``, space-joined."""
    runs = [F.col(w)]
    for k in range(1, n):
        count = F.greatest(F.size(w) - k, F.lit(0))
        runs.append(F.zip_with(F.slice(runs[-1], 1, count), F.slice(w, k + 1, count), lambda a, b: F.concat(a, F.lit(" "), b)))
    return F.concat(*runs)


def ngram_terms(w: str, ngram_mode: str = "shifted") -> Column:
    if ngram_mode not in NGRAM_MODES:
        raise ValueError(f"ngram_mode must be one of {NGRAM_MODES}, got {ngram_mode!r}")
    return shifted_terms(w) if ngram_mode == "shifted" else complete_terms(w)


def with_terms(df: DataFrame, text: str = "text", ngram_mode: str = "shifted") -> DataFrame:
    """Adds ``words`` and ``terms`` (duplicates kept, in order)."""
    return df.withColumn("words", words(F.col(text))).withColumn("terms", ngram_terms("words", ngram_mode))
