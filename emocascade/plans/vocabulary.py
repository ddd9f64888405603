"""Jobs that keep the corpus vocabulary up to date and look for words it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.functions.text import words
from emocascade.operators.spelling import spelling_suggestions
from emocascade.sources.storage import cut_lineage, new_work_dir
from emocascade.sources.tables import read_table
from emocascade.sources.versions import add_periods, version_changes


def update_vectorizer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Takes in the ratings by calendar month, and reports what each month's version changed.

    ``sources.versions.load_version`` loads any month's version from ``out_dir/versions``.
    Running the job again on the same folder replaces the months it holds.
    """
    path = f"{out_dir or new_work_dir(spark, 'vectorizer')}/versions"
    period = F.to_date(F.date_trunc("month", "created_utc")).alias("period")
    add_periods(read_table(spark, tables_dir, "annotations").select(period, F.col("row_id").alias("doc_id"), "text"), path)
    return version_changes(spark, path).withColumnRenamed("period", "month")


def prompt_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that users typed and no document has, with the known words one typing error away."""
    count = F.count(F.lit(1))
    distinct = F.explode(F.array_distinct(words(F.col("text")))).alias("word")
    known = cut_lineage(read_table(spark, tables_dir, "documents").select(distinct).groupBy("word").agg(count.alias("n_docs")))
    typed = read_table(spark, tables_dir, "conversations").where("role = 'user'").select(distinct)
    typed = typed.groupBy("word").agg(count.alias("n_texts"))
    return spelling_suggestions(cut_lineage(typed.join(known, "word", "left_anti")), known)
