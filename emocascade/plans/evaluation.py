"""Stage-2 jobs: head outputs on gold inputs, reports and losses.

Gold inputs are the 28 emotion cells of each answered annotations row, in
scored order (rows with NULL cells are left out). The head is the
hand-written weight sheet, bound by emotion name. Reports join predictions
to the latest answers on ``doc_id`` and aggregate per emoji.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.functions.labels import EMOJI
from emocascade.functions.math import exact_bce
from emocascade.operators.head import DenseHead, best_output
from emocascade.plans.corpus import hand_written_head
from emocascade.plans.labels import answers, gold_stage_rows, stage_splits
from emocascade.sources.tables import gold_emotion_inputs, read_table


def gold_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, x)``: gold emotion inputs of every answered row."""
    answered = read_table(spark, tables_dir, "emoji_answers").select(F.col("row_id").alias("doc_id")).distinct()
    inputs = gold_emotion_inputs(read_table(spark, tables_dir, "annotations"))
    return inputs.join(answered, "doc_id", "left_semi")


def emoji_long(df: DataFrame, key: str, arrays: dict[str, Column]) -> DataFrame:
    """One row per ``key`` and emoji from arrays in emoji order."""
    names = F.array(*[F.lit(e) for e in EMOJI])
    zipped = F.arrays_zip(names.alias("emoji"), *[c.alias(n) for n, c in arrays.items()])
    return df.select(key, F.explode(zipped).alias("_z")).select(
        key, F.col("_z.emoji").alias("emoji"), *[F.col(f"_z.{n}").alias(n) for n in arrays]
    )


def binary(p: Column) -> Column:
    """1 only when ``p > 0.5``."""
    return F.transform(p, lambda v: F.when(v > 0.5, 1).otherwise(0))


def head_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emoji outputs of the hand-written head on gold inputs: raw, binary, 3 decimals."""
    head = hand_written_head(spark, tables_dir)
    p = gold_inputs(spark, tables_dir).select("doc_id", head.probabilities(F.col("x")).alias("p"))
    return emoji_long(
        p, "doc_id", {"p": F.col("p"), "binary": binary(F.col("p")), "p3": F.transform("p", lambda v: F.bround(v, 3))}
    )


def percent_rows(head: DenseHead, inputs: DataFrame) -> DataFrame:
    """``(doc_id, pct array, best, best_pct)`` for input vectors ``x``."""
    pct = inputs.select("doc_id", head.percentages(F.col("x")).alias("pct"))
    return pct.select("doc_id", "pct", best_output(F.col("pct"), head.outputs).alias("_b")).select(
        "doc_id", "pct", F.col("_b.best").alias("best"), F.col("_b.value").alias("best_pct")
    )


def head_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent per emoji, keyed by emoji, for every gold input row."""
    rows = percent_rows(hand_written_head(spark, tables_dir), gold_inputs(spark, tables_dir))
    return rows.select("doc_id", F.map_from_arrays(F.array(*[F.lit(e) for e in EMOJI]), "pct").alias("pct"))


def best_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best emoji per gold input row by rounded percent, earliest emoji on ties."""
    rows = percent_rows(hand_written_head(spark, tables_dir), gold_inputs(spark, tables_dir))
    return rows.select("doc_id", "best", F.col("best_pct").alias("pct"))


def graded(predictions: DataFrame, sheet: DataFrame) -> DataFrame:
    """``(doc_id, emoji, pred, y)``: binary predictions joined to the answers."""
    both = predictions.join(sheet, "doc_id")
    return emoji_long(both, "doc_id", {"pred": F.col("pred"), "y": F.col("y")})


def accuracy_report(pairs: DataFrame) -> DataFrame:
    """Per emoji: accuracy, answer share and prediction share in percent, 1 decimal."""
    def share(cond: Column) -> Column:
        return F.bround(F.lit(100.0) * F.count_if(cond) / F.count(F.lit(1)), 1)

    return pairs.groupBy("emoji").agg(
        share(F.col("pred") == F.col("y")).alias("accuracy"),
        share(F.col("y") == 1).alias("answer_share"),
        share(F.col("pred") == 1).alias("pred_share"),
    )


def confusion(pairs: DataFrame) -> DataFrame:
    """Per emoji: true and false positives and negatives."""
    p, y = F.col("pred"), F.col("y")
    return pairs.groupBy("emoji").agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    )


def gold_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    head = hand_written_head(spark, tables_dir)
    preds = gold_inputs(spark, tables_dir).select("doc_id", binary(head.probabilities(F.col("x"))).alias("pred"))
    return graded(preds, answers(spark, tables_dir))


def label_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades the hand-written head on gold inputs, per emoji."""
    return accuracy_report(gold_pairs(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positives and negatives of the head on gold inputs, per emoji."""
    return confusion(gold_pairs(spark, tables_dir))


def split_losses(head: DenseHead, rows: DataFrame, splits: DataFrame) -> DataFrame:
    """``(emoji, split, n, bce)``: mean unclipped loss; NULL for an empty split.

    A saturated probability (loss not finite) fails the job.
    """
    spark = rows.sparkSession
    p = emoji_long(rows.select("doc_id", head.probabilities(F.col("x")).alias("p")), "doc_id", {"p": F.col("p")})
    scored = splits.join(p, ["emoji", "doc_id"])
    losses = scored.groupBy("emoji", "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(exact_bce(F.col("p"), F.col("y").cast("double"))).alias("bce")
    )
    grid = spark.createDataFrame([(e, s) for e in EMOJI for s in ("train", "validation")], "emoji string, split string")
    return grid.join(F.broadcast(losses), ["emoji", "split"], "left").select(
        "emoji", "split", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "bce"
    )


def mean_bce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted, unclipped loss of the hand-written head per emoji and split."""
    rows = gold_stage_rows(spark, tables_dir)
    return split_losses(hand_written_head(spark, tables_dir), rows, stage_splits(rows))


