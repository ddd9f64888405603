"""A vectorizer that grows with its corpus and keeps every version.

Document frequencies of different documents add up. Each period (a month, say) is
therefore stored as its own counts, and a version is the sum of all periods up to
its own: adding one reads only the new documents, earlier versions never change, and a
period taken in again replaces its counts instead of adding to them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emocascade.operators.features import Vectorizer, idf_column, term_lists

_SCHEMA = "term string, n bigint, period date"


def add_periods(docs: DataFrame, path: str, ngram_mode: str = "shifted") -> None:
    """Stores the counts of all periods of ``docs`` (``period, doc_id, text``) under ``path``.

    ``docs`` must hold its periods whole; other periods stay as they are. The row without a
    term counts the period's documents, those without terms included.
    """
    terms = term_lists(docs.select("period", F.struct("period", "doc_id").alias("key"), "text"), "key", ngram_mode)
    each = F.explode(F.array_append(F.array_distinct("terms"), F.lit(None).cast("string"))).alias("term")
    counts = terms.select(F.col("key.period").alias("period"), each).groupBy("period", "term").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.select("term", "n", "period").repartition("period", F.pmod(F.hash("term"), F.lit(16))).write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path)


def load_version(spark: SparkSession, path: str, period: datetime.date, ngram_mode: str = "shifted") -> Vectorizer:
    """The vectorizer as of ``period``: fitted on all documents of that period and earlier ones."""
    counts = spark.read.schema(_SCHEMA).parquet(path).where(F.col("period") <= F.lit(period))
    n_docs = counts.where(F.col("term").isNull()).agg(F.sum("n")).first()[0] or 0
    df = counts.where(F.col("term").isNotNull()).groupBy("term").agg(F.sum("n").alias("df"))
    return Vectorizer(df.select("term", "df", idf_column(F.col("df"), n_docs).alias("idf")), n_docs, ngram_mode)


def version_changes(spark: SparkSession, path: str) -> DataFrame:
    """``(period, term, n_docs, df, idf)``: what each version changed, one row per term of its own documents."""
    counts = spark.read.schema(_SCHEMA).parquet(path)
    so_far = F.sum("n").over(Window.partitionBy("term").orderBy("period"))
    totals = counts.where(F.col("term").isNull()).select("period", so_far.alias("n_docs"))
    terms = counts.where(F.col("term").isNotNull()).select("period", "term", so_far.alias("df"))
    idf = idf_column(F.col("df"), F.col("n_docs")).alias("idf")
    return terms.join(F.broadcast(totals), "period").select("period", "term", "n_docs", "df", idf)
