"""TF-IDF featurisation of a corpus and of unseen text.

Plan shape, chosen for corpora far larger than memory:

* documents are hash-partitioned by their key once, as raw text (the
  cheapest form to move); tokenising, n-grams and per-document term counts
  then run in the same tasks, and every later aggregate keyed by the
  document reuses that partitioning instead of shuffling again;
* document frequency explodes each document's *distinct* terms
  (``array_distinct``) and counts them with a partially aggregated
  ``groupBy(term)``, so a term present in every document (the empty term,
  "the") costs one row per map task in the shuffle, not one per document;
* the IDF table is vocabulary-sized and is never collected or broadcast by
  hint; joins against it are left to the planner and AQE, which broadcast
  only when the measured size is below the threshold and split skewed
  partitions otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emocascade.functions.text import with_terms
from emocascade.operators.ordered import dense_index
from emocascade.sources.storage import cut_lineage

# A table of terms is broadcast to a join only below this measured size.
BROADCAST_BYTES = 64 * 1024 * 1024


def term_side(table: DataFrame, terms: DataFrame, numbers: int) -> DataFrame:
    """``table`` for a join on ``term``: broadcast if its measured size is small.

    ``terms`` holds at least the table's terms and is cheap to read; ``numbers`` is
    how many 8-byte values go with each. Beyond the limit both sides are shuffled,
    and AQE splits the partitions of very common terms.
    """
    size = terms.agg(F.sum(F.octet_length("term") + 8 * numbers + 16)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table.hint("shuffle_merge")


def tokenized(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, words)``: lower-cased word tokens of every document, in order."""
    return with_terms(docs.select(key, "text")).select(key, "words")


def term_lists(docs: DataFrame, key: str = "doc_id", ngram_mode: str = "shifted") -> DataFrame:
    """``(key, terms, n_terms)``: each document's term list, duplicates kept."""
    return with_terms(docs.select(key, "text"), ngram_mode=ngram_mode).select(
        key, "terms", F.size("terms").alias("n_terms")
    )


def known(exploded: DataFrame, term: str = "term") -> DataFrame:
    """The rows of ``exploded`` that have a term.

    For arrays exploded by an ``_outer`` generator. Without it Spark tests each array for being
    empty before it is exploded, and makes it anew for the test, with all its steps in one expression.
    """
    return exploded.where(F.col(term).isNotNull())


def packed_counts(docs: DataFrame, key: str = "doc_id", ngram_mode: str = "shifted") -> DataFrame:
    """``(key, n_terms, counts array<struct<term, cnt>>)``: one row per document.

    Equal terms stand together once a document's list is sorted, so the length of each run is
    a count, and no aggregate has to hold or spill the terms of the corpus. A document
    without terms has one NULL term; :func:`known` drops it.
    """
    lists = term_lists(docs, key, ngram_mode)
    runs = lists.select(key, "n_terms", F.sort_array("terms").alias("_sorted"))
    at = F.sequence(F.lit(0), F.greatest(F.col("n_terms") - 1, F.lit(0)))
    new = F.filter(at, lambda i: (i == 0) | (F.get("_sorted", i) != F.get("_sorted", i - 1)))
    runs = runs.select(key, "n_terms", "_sorted", new.alias("_starts"))

    def counted(start: Column, place: Column) -> Column:
        end = F.coalesce(F.get("_starts", place + 1), F.col("n_terms"))
        return F.struct(F.get("_sorted", start).alias("term"), (end - start).cast("long").alias("cnt"))

    return runs.select(key, "n_terms", F.transform("_starts", counted).alias("counts"))


def term_counts(docs: DataFrame, key: str = "doc_id", ngram_mode: str = "shifted") -> DataFrame:
    """``(key, n_terms, term, cnt)`` per document and distinct term, made where the document is."""
    return known(packed_counts(docs, key, ngram_mode).select(key, "n_terms", F.inline_outer("counts")))


def term_frequency(docs: DataFrame, key: str = "doc_id", ngram_mode: str = "shifted") -> DataFrame:
    """``(key, term, cnt, n_terms, tf)`` per document and distinct term.

    ``n_terms`` counts every term of the document (bigrams and the empty term
    included), so ``tf`` sums to 1 per document. Documents without terms give
    no rows.
    """
    return term_counts(docs, key, ngram_mode).select(
        key,
        "term",
        "cnt",
        F.col("n_terms").cast("int").alias("n_terms"),
        (F.col("cnt") / F.col("n_terms")).alias("tf"),
    )


def document_frequency(
    docs: DataFrame, ngram_mode: str = "shifted", key: str = "doc_id", terms: DataFrame | None = None
) -> DataFrame:
    """``(term, df)``: number of documents whose term list contains the term.

    With ``terms`` only those terms are counted, and the others never shuffled.
    """
    distinct_terms = known(term_lists(docs, key, ngram_mode).select(F.explode_outer(F.array_distinct("terms")).alias("term")))
    if terms is not None:
        distinct_terms = distinct_terms.join(term_side(terms, terms, 0), "term", "left_semi")
    return distinct_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_column(df: Column, n_docs: Column | int) -> Column:
    """``ln(N / (1 + df))``; zero or negative for very common terms, kept as is."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    return F.log(n.cast("double") / (F.lit(1.0) + df))


@dataclass(frozen=True)
class Vectorizer:
    """A fitted TF-IDF vectorizer: the ``(term, df, idf)`` table and corpus size.

    The vocabulary is exactly the set of terms in ``idf``.
    """

    idf: DataFrame
    n_docs: int
    ngram_mode: str = "shifted"

    def idf_side(self) -> DataFrame:
        """The IDF table for a join, broadcast only when measured to be small."""
        return term_side(self.idf.select("term", "idf"), self.idf, 1)

    def vocabulary(self) -> DataFrame:
        """``(term, term_id)``: dense ids in ascending code point order of term."""
        return dense_index(self.idf, "term", "term_id")

    def transform_ids(self, docs: DataFrame, vocabulary: DataFrame, key: str = "doc_id") -> DataFrame:
        """``(key, term_id, x)``: as :meth:`transform`, keyed by vocabulary id.

        IDF and ids are joined first (both vocabulary-sized), so the
        corpus-sized term table is joined once.
        """
        table = self.idf.select("term", "idf").join(vocabulary.select("term", "term_id"), "term")
        table = term_side(table, self.idf, 2)
        tf = term_frequency(docs, key, self.ngram_mode)
        return tf.join(table, "term").select(key, "term_id", (F.col("tf") * F.col("idf")).alias("x"))

    def transform(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """``(key, term, x)`` for the terms of ``docs`` that are in the vocabulary.

        ``tf`` counts every term of a document, known or not; unknown terms
        then drop out, so a document may have no rows.
        """
        tf = term_frequency(docs, key, self.ngram_mode)
        return tf.join(self.idf_side(), "term").select(
            key, "term", (F.col("tf") * F.col("idf")).alias("x")
        )


def fit_vectorizer(
    docs: DataFrame,
    ngram_mode: str = "shifted",
    key: str = "doc_id",
    n_docs: int | None = None,
    terms: DataFrame | None = None,
) -> Vectorizer:
    """Fits document frequencies and IDF over every document of ``docs``.

    N counts all documents, empty ones included. It is one number, read with
    a count before the IDF plan is built. The IDF table is checkpointed to
    the shared folder: every later join reads it instead of re-running the
    corpus pass, and a lost executor does not send it back to the corpus.
    ``n_docs`` may pass N when the caller can count the source more cheaply
    (a Parquet row count is read from file footers). ``terms`` limits the
    vocabulary to the terms that a model weighs, when nothing else is needed.
    """
    if n_docs is None:
        n_docs = docs.count()
    df = document_frequency(docs, ngram_mode, key, terms)
    idf = cut_lineage(df.select("term", "df", idf_column(F.col("df"), n_docs).alias("idf")))
    return Vectorizer(idf=idf, n_docs=n_docs, ngram_mode=ngram_mode)


CELL_TYPE = "array<struct<term_id:bigint,x:double>>"


def sparse_rows(triples: DataFrame, docs: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """One sparse row per document from ``(key, term_id, x)`` triples.

    Cells repeating a ``(key, term_id)`` add up; indices ascend and values
    follow them. Documents without triples get empty arrays. Both aggregates
    are keyed by the document, so the assembly costs one shuffle on ``key``.
    """
    cells = triples.repartition(key).groupBy(key, "term_id").agg(F.sum("x").alias("x"))
    packed = cells.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("term_id", "x"))).alias("_cells"))
    rows = docs.select(key).join(packed, key, "left")
    cells_col = F.coalesce(F.col("_cells"), F.array().cast(CELL_TYPE))
    return rows.select(
        key,
        F.lit(size).cast("long").alias("size"),
        F.transform(cells_col, lambda c: c["term_id"]).alias("indices"),
        F.transform(cells_col, lambda c: c["x"]).alias("values"),
    )
