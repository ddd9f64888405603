"""Readers for the project's input tables and the views jobs derive from them.

Every reader takes the folder that holds the tables; table files are
``<folder>/<name>.parquet``. Readers select only the columns a job needs,
so Parquet scans are pruned and filters are pushed down by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.functions.labels import EMOJI, SCORED_EMOTIONS

#: Partitions of the shuffled texts for each partition that the table is read in.
TEXT_PARTS = 8


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def on_all_cores(df: DataFrame) -> DataFrame:
    """``df``, dealt out anew only if its files make fewer tasks than there are cores.

    A small table is often one file with one row group, and all work on it would
    run in one task. Large tables are read where they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def corpus_texts(annotations: DataFrame) -> DataFrame:
    """One document per annotations row: ``(doc_id, text)``, NULL text as empty.

    Repeated ratings of one comment stay separate documents.
    """
    return annotations.select(F.col("row_id").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def corpus_documents(annotations: DataFrame) -> DataFrame:
    """:func:`corpus_texts`, hash-partitioned by ``doc_id`` while still raw text.

    Per-document steps after tokenising (term counts, score sums) then reuse this
    one shuffle. Jobs without such steps read the texts where they are. The number of
    partitions follows the input and is fixed: texts are small, and AQE would put
    them together into a few tasks, which then hold all terms.
    """
    texts = corpus_texts(annotations)
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(max(cores, TEXT_PARTS * texts.rdd.getNumPartitions()), "doc_id")


def latest_answers(emoji_answers: DataFrame) -> DataFrame:
    """The emoji answer sheet: ``(doc_id, y array<int>)`` in emoji order.

    A row answered more than once keeps its latest answer (ties: larger
    answer_id); a NULL cell counts as 0. ``max_by`` aggregates partially on
    each map task, so a heavily re-answered row cannot skew the shuffle.
    """
    cells = F.array(*[F.coalesce(F.col(e), F.lit(0)).cast("int") for e in EMOJI])
    return emoji_answers.groupBy(F.col("row_id").alias("doc_id")).agg(
        F.max_by(cells, F.struct("labelled_at", "answer_id")).alias("y")
    )


def gold_emotion_inputs(annotations: DataFrame) -> DataFrame:
    """``(doc_id, x array<double>)``: the 28 emotion cells in scored order.

    Rows with any NULL emotion cell are left out.
    """
    complete = F.lit(True)
    for e in SCORED_EMOTIONS:
        complete = complete & F.col(e).isNotNull()
    return annotations.where(complete).select(
        F.col("row_id").alias("doc_id"),
        F.array(*[F.col(e).cast("double") for e in SCORED_EMOTIONS]).alias("x"),
    )


def distinct_prompts(prompts: DataFrame) -> DataFrame:
    """Prompts as documents: one row per ``prompt_id`` (copies are identical)."""
    return prompts.dropDuplicates(["prompt_id"]).select(
        "prompt_id", F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def is_exit_prompt(text) -> F.Column:
    """True for the console's quit command: 'exit' in any case and padding."""
    stripped = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)^\s+|\s+$", "")
    return F.lower(stripped) == F.lit("exit")
