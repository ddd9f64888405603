"""Per-label targets, training samples and validation splits.

Every operator here is order-dependent (a prefix by ``doc_id``, the first or
last k rows of a class). A plain ``Window.partitionBy(label)`` would put all
of a label's rows into one task, and one label can hold most of the corpus.
Each sample or split is a cut-off of ``doc_id`` per label instead
(:func:`keys_at`), so its rows are filtered where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emocascade.operators.ordered import keys_at


def unpivot_targets(wide: DataFrame, key: str, labels: Sequence[str], label_col: str = "label") -> DataFrame:
    """``(key, label, y)``: one row per non-NULL label cell of a wide table.

    NULL cells mean "no target" and are dropped. The cells are exploded where the row is.
    Spark's ``unpivot`` is not used, as a cached table that holds one is not found again
    when a plan reads it twice, and is then made anew from its files.
    """
    cells = F.array(*[F.struct(F.lit(c).alias(label_col), F.col(c).cast("int").alias("y")) for c in labels])
    return wide.select(key, F.inline_outer(cells)).where(F.col("y").isNotNull())


def label_counts(targets: DataFrame, labels: Sequence[str], label_col: str = "label") -> DataFrame:
    """``(label, n_pos, n_rows)`` for every label of ``labels``, zeros included."""
    spark = targets.sparkSession
    counts = targets.groupBy(label_col).agg(
        F.sum("y").cast("long").alias("n_pos"), F.count(F.lit(1)).alias("n_rows")
    )
    names = spark.createDataFrame([(lbl,) for lbl in labels], f"{label_col} string")
    return names.join(F.broadcast(counts), label_col, "left").select(
        label_col,
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def with_cut(rows: DataFrame, among: DataFrame, by: list[str], at: Column, key: str) -> DataFrame:
    """``rows`` plus ``cut``: per group, the key of row number ``at`` of ``among``.

    ``at`` is an aggregate over the group's ``rows``; ``cut`` is NULL where
    ``among`` has no such row.
    """
    cuts = keys_at(among, by, key, rows.groupBy(*by).agg(at.cast("long").alias("at")), few_groups=True)
    return rows.join(F.broadcast(cuts.select(*by, F.col(key).alias("cut"))), by, "left")


def prefix_sample(targets: DataFrame, key: str = "doc_id", label_col: str = "label") -> DataFrame:
    """The per-label training sample as the classifier draws it.

    Ordered by ``key``, keep every row up to and including the negative
    number ``n_pos + 1``; with fewer negatives keep all rows. This keeps the
    natural class ratio.
    """
    cut = with_cut(targets, targets.where(F.col("y") == 0), [label_col], F.sum("y") + 1, key)
    return cut.where(F.col("cut").isNull() | (F.col(key) <= F.col("cut"))).select(label_col, key, "y")


def balanced_sample(targets: DataFrame, key: str = "doc_id", label_col: str = "label") -> DataFrame:
    """Equally many positives and negatives per label, earliest first.

    With ``n_pos`` positives and ``n_neg`` negatives, keeps the first
    ``min(n_pos, n_neg)`` of each class by ``key``. A label lacking either
    class keeps nothing.
    """
    quota = F.least(F.sum("y"), F.sum(F.lit(1) - F.col("y")))
    sizes = targets.groupBy(label_col).agg(quota.cast("long").alias("at"))
    sizes = sizes.select(label_col, "at", F.explode(F.array(F.lit(0), F.lit(1))).alias("y"))
    cuts = keys_at(targets, [label_col, "y"], key, sizes, few_groups=True).withColumnRenamed(key, "cut")
    kept = targets.join(F.broadcast(cuts), [label_col, "y"]).where(F.col(key) <= F.col("cut"))
    return kept.select(label_col, key, "y")


def validation_split(
    sample: DataFrame, val_frac: float = 0.2, key: str = "doc_id", label_col: str = "label"
) -> DataFrame:
    """Adds ``split``: the first ``floor(val_frac * n)`` sampled rows by ``key`` validate."""
    cut = with_cut(sample, sample, [label_col], F.floor(F.lit(float(val_frac)) * F.count(F.lit(1))), key)
    split = F.when(F.col(key) <= F.col("cut"), F.lit("validation")).otherwise(F.lit("train"))
    return cut.withColumn("split", split).select(*sample.columns, "split")


def last_positives_holdout(
    targets: DataFrame, k: int = 3, key: str = "doc_id", label_col: str = "emoji"
) -> DataFrame:
    """Adds ``split``: per label, the ``k`` positives with the largest key validate.

    All other rows (negatives and earlier positives) train.
    """
    first = F.greatest(F.sum("y") - (k - 1), F.lit(1))
    cut = with_cut(targets, targets.where(F.col("y") == 1), [label_col], first, key)
    held = (F.col("y") == 1) & (F.col(key) >= F.col("cut"))
    return cut.select(label_col, key, "y", F.when(held, F.lit("validation")).otherwise(F.lit("train")).alias("split"))


def first_rows(df: DataFrame, n: int, key: str = "doc_id") -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (all rows if fewer).

    ``orderBy().limit()`` plans as a top-k: each task keeps its own ``n``
    best rows and only those reach the final merge.
    """
    return df.orderBy(key).limit(n)
