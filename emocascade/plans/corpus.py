"""Shared inputs of the jobs: the labelled corpus, its fitted vectorizer, models.

Each job reads what it needs from a tables folder holding
``annotations``, ``emoji_answers``, ``head_weights``, ``model_weights``,
``model_heads`` and ``prompts`` as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emocascade.functions.labels import SCORED_EMOTIONS
from emocascade.operators.features import Vectorizer, fit_vectorizer
from emocascade.operators.head import DenseHead, head_from_sheet
from emocascade.operators.scoring import LinearModel, ScoringSpec, model_version, weighed_terms
from emocascade.sources.tables import corpus_documents, corpus_texts, on_all_cores, read_table

NEW_VERSION = "v2"
OLD_VERSION = "v1"


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, text)``: every annotations row is one document; partitioned by ``doc_id``."""
    return corpus_documents(read_table(spark, tables_dir, "annotations"))


def unsorted_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same documents as they are stored, for jobs that aggregate nothing per document."""
    return corpus_texts(read_table(spark, tables_dir, "annotations"))


def corpus_vectorizer(spark: SparkSession, tables_dir: str, ngram_mode: str = "shifted") -> Vectorizer:
    """The TF-IDF vectorizer fitted on every annotations row.

    N is the row count of the table itself, read before any shuffle.
    """
    n_docs = read_table(spark, tables_dir, "annotations").count()
    return fit_vectorizer(on_all_cores(unsorted_corpus(spark, tables_dir)), ngram_mode, n_docs=n_docs)


def model_vectorizer(spark: SparkSession, tables_dir: str, specs: Sequence[ScoringSpec]) -> Vectorizer:
    """:func:`corpus_vectorizer` for the terms that the models weigh; scoring reads no others."""
    n_docs = read_table(spark, tables_dir, "annotations").count()
    return fit_vectorizer(on_all_cores(unsorted_corpus(spark, tables_dir)), n_docs=n_docs, terms=weighed_terms(specs))


def saved_model(spark: SparkSession, tables_dir: str, version: str = NEW_VERSION) -> LinearModel:
    return model_version(
        read_table(spark, tables_dir, "model_weights"),
        read_table(spark, tables_dir, "model_heads"),
        version,
    )


def scored(model: LinearModel, name: str = "z", use_bias: bool = True) -> ScoringSpec:
    return ScoringSpec(model=model, labels=SCORED_EMOTIONS, name=name, use_bias=use_bias)


def hand_written_head(spark: SparkSession, tables_dir: str) -> DenseHead:
    return head_from_sheet(read_table(spark, tables_dir, "head_weights"))
