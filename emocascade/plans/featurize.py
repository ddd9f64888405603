"""Corpus featurisation jobs: tokens, terms, vocabulary, TF, DF, IDF, TF-IDF.

Each job treats every annotations row as one document (``doc_id = row_id``,
NULL text as empty) and fits on all of them. Jobs that write take an output
folder and default to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.operators import features as fe
from emocascade.plans.corpus import corpus, corpus_vectorizer, unsorted_corpus
from emocascade.sources import artifacts
from emocascade.sources.storage import new_work_dir
from emocascade.sources.tables import distinct_prompts, read_table


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word tokens of every document, in text order."""
    return fe.tokenized(unsorted_corpus(spark, tables_dir))


def corpus_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's terms: its words, then the shifted bigrams."""
    return fe.term_lists(unsorted_corpus(spark, tables_dir), ngram_mode="shifted").select(
        "doc_id", "terms", F.col("n_terms").cast("int").alias("n_terms")
    )


def complete_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's terms with true bigrams: the words, then every word pair."""
    return fe.term_lists(unsorted_corpus(spark, tables_dir), ngram_mode="complete").select(
        "doc_id", "terms", F.col("n_terms").cast("int").alias("n_terms")
    )


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct corpus term with a dense id in ascending code point order."""
    return corpus_vectorizer(spark, tables_dir).vocabulary()


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative frequency of each distinct term in each document."""
    return fe.term_frequency(corpus(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents containing each term."""
    return fe.document_frequency(unsorted_corpus(spark, tables_dir))


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``idf = ln(N / (1 + df))`` for every corpus term."""
    return corpus_vectorizer(spark, tables_dir).idf


def corpus_features(spark: SparkSession, tables_dir: str) -> tuple[fe.Vectorizer, DataFrame]:
    """The fitted vectorizer and the corpus TF-IDF table ``(doc_id, term, x)``."""
    vec = corpus_vectorizer(spark, tables_dir)
    return vec, vec.transform(corpus(spark, tables_dir))


def tfidf_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnormalised TF-IDF of every term in every document of the fitted corpus."""
    return corpus_features(spark, tables_dir)[1]


def tfidf_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompts vectorised with the IDF and vocabulary frozen from the corpus."""
    vec = corpus_vectorizer(spark, tables_dir)
    prompts = distinct_prompts(read_table(spark, tables_dir, "prompts"))
    return vec.transform(prompts, key="prompt_id")


def written_triples(spark: SparkSession, tables_dir: str, vec: fe.Vectorizer, out_dir: str) -> DataFrame:
    """Writes ``(doc_id, term_id, x)`` for the corpus under ``vec`` and reads it back."""
    triples = vec.transform_ids(corpus(spark, tables_dir), vec.vocabulary())
    return artifacts.save_table(triples, out_dir)


def write_feature_triples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the corpus TF-IDF triples to a folder (overwriting) and reads them back."""
    out_dir = out_dir or new_work_dir(spark, "feature-triples")
    return written_triples(spark, tables_dir, corpus_vectorizer(spark, tables_dir), out_dir)


def assemble_feature_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One sparse row per document from the written triples, saved and reloaded."""
    out_dir = out_dir or new_work_dir(spark, "feature-matrix")
    vec = corpus_vectorizer(spark, tables_dir)
    triples = written_triples(spark, tables_dir, vec, f"{out_dir}/triples")
    rows = fe.sparse_rows(triples, corpus(spark, tables_dir), vec.idf.count())
    return artifacts.save_table(rows, f"{out_dir}/matrix")


def featurize_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the vectorizer and writes it, the feature triples and the matrix.

    Every write overwrites, so a rerun into the same folder replaces the
    artifacts. Returns the written matrix read back.
    """
    out_dir = out_dir or new_work_dir(spark, "featurized")
    docs = corpus(spark, tables_dir)
    vec = corpus_vectorizer(spark, tables_dir)
    artifacts.save_vectorizer(vec, out_dir)
    saved = artifacts.load_vectorizer_table(spark, out_dir)
    frozen = fe.Vectorizer(saved.select("term", "df", "idf"), vec.n_docs, vec.ngram_mode)
    triples = artifacts.save_table(frozen.transform_ids(docs, saved), f"{out_dir}/triples")
    rows = fe.sparse_rows(triples, docs, saved.count())
    matrix = artifacts.save_table(rows, f"{out_dir}/matrix")
    return matrix.select("doc_id", "indices", "values")


def vectorizer_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saves the fitted vocabulary and IDF with N, and reads them back."""
    out_dir = out_dir or new_work_dir(spark, "vectorizer")
    artifacts.save_vectorizer(corpus_vectorizer(spark, tables_dir), out_dir)
    return artifacts.load_vectorizer_table(spark, out_dir).select("term", "term_id", "df", "idf", "n_docs")
