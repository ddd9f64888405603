"""Intermediate tables of a job, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emocascade.sources.storage import new_work_dir


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` doesn't have: longer than all of its own."""
    return "_" + max(df.columns, key=len)


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet under ``spark.checkpoint.dir`` and reads it back.

    Later steps then start from the written table: nothing is computed twice, and
    a lost executor costs only its own running tasks.
    """
    path = new_work_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
