"""Label, sample and stage-table jobs over the labelled corpus and answer sheet.

Targets: every annotations row is a document (``doc_id = row_id``) with one
0/1 target per trained label; a NULL cell means "no target". The answer
sheet keeps each answered row's latest answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.functions.labels import BIAS_ROW, CORPUS_LABEL_COLUMNS, EMOJI, TRAINED_LABELS
from emocascade.operators import sampling
from emocascade.operators.head import weight_sheet_parameters
from emocascade.sources import artifacts
from emocascade.sources.storage import new_work_dir
from emocascade.sources.tables import gold_emotion_inputs, latest_answers, on_all_cores, read_table

VAL_FRAC = 0.2
HOLDOUT_K = 3
HEAD_ROWS = 294

STATUS_OK, STATUS_UNLABELLED, STATUS_INVALID = "ok", "unlabelled", "invalid"


def targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, label, y)``: one row per non-NULL trained-label cell."""
    ann = read_table(spark, tables_dir, "annotations").select(F.col("row_id").alias("doc_id"), *TRAINED_LABELS)
    return sampling.unpivot_targets(on_all_cores(ann), "doc_id", TRAINED_LABELS)


def label_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One binary target per document and trained label."""
    return targets(spark, tables_dir)


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives and labelled documents per trained label (29 rows)."""
    return sampling.label_counts(targets(spark, tables_dir), TRAINED_LABELS)


def prefix_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's training sample: the prefix up to the negative past the positive count."""
    return sampling.prefix_sample(targets(spark, tables_dir)).select("label", "doc_id", "y")


def balanced_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equally many positives and negatives per label, earliest first."""
    return sampling.balanced_sample(targets(spark, tables_dir))


def split_rows(spark: SparkSession, tables_dir: str, val_frac: float = VAL_FRAC) -> DataFrame:
    """``(label, doc_id, y, split)``: the prefix sample split by position."""
    sample = sampling.prefix_sample(targets(spark, tables_dir))
    return sampling.validation_split(sample, val_frac).select("label", "doc_id", "y", "split")


def validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fifth of each label's sample validates, the rest trains."""
    return split_rows(spark, tables_dir)


def sample_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled rows, sampled positives and validation rows per trained label."""
    rows = split_rows(spark, tables_dir)
    sizes = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("y").alias("n_pos"),
        F.count_if(F.col("split") == "validation").alias("n_val"),
    )
    names = spark.createDataFrame([(lbl,) for lbl in TRAINED_LABELS], "label string")
    return names.join(F.broadcast(sizes), "label", "left").select(
        "label", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_pos", "n_val")]
    )


def answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, y array<int>)``: each answered row's latest answer."""
    return latest_answers(read_table(spark, tables_dir, "emoji_answers"))


def answer_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage-2 answer sheet: ten emoji answers per answered row."""
    return answers(spark, tables_dir)


def head_rows(spark: SparkSession, tables_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """The first ``n`` answered rows by row id, the hand-labelled subset."""
    return sampling.first_rows(answers(spark, tables_dir), n)


def answer_targets(sheet: DataFrame) -> DataFrame:
    """``(emoji, doc_id, y)``: the answer sheet long, one row per emoji."""
    names = F.array(*[F.lit(e) for e in EMOJI])
    return sheet.select("doc_id", F.explode(F.arrays_zip(names.alias("emoji"), F.col("y").alias("y"))).alias("_a")).select(
        F.col("_a.emoji").alias("emoji"), "doc_id", F.col("_a.y").alias("y")
    )


def last_positives_holdout(spark: SparkSession, tables_dir: str, k: int = HOLDOUT_K) -> DataFrame:
    """Per emoji, the last ``k`` positive answers validate; all other rows train."""
    return sampling.last_positives_holdout(answer_targets(answers(spark, tables_dir)), k)


def gold_input_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered rows' label cells without neutral, as ints in table column order.

    Rows with any NULL label cell are left out.
    """
    ann = read_table(spark, tables_dir, "annotations")
    answered = read_table(spark, tables_dir, "emoji_answers").select(F.col("row_id")).distinct()
    complete = F.lit(True)
    for c in CORPUS_LABEL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    kept = [c for c in CORPUS_LABEL_COLUMNS if c != "neutral"]
    rows = ann.where(complete).join(answered, "row_id", "left_semi")
    return rows.select(F.col("row_id").alias("doc_id"), F.array(*[F.col(c).cast("int") for c in kept]).alias("x"))


def gold_stage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, x array<double>, y array<int>)``: gold inputs with their answers.

    Inputs are the 28 emotion cells in scored order; rows with NULL cells
    are left out.
    """
    inputs = gold_emotion_inputs(read_table(spark, tables_dir, "annotations"))
    return inputs.join(answers(spark, tables_dir), "doc_id")


def stage_table_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the stage-2 gold inputs and answers keyed by document, reads them back."""
    out_dir = out_dir or new_work_dir(spark, "stage-tables")
    rows = gold_stage_rows(spark, tables_dir)
    inputs = artifacts.save_table(rows.select("doc_id", "x"), f"{out_dir}/inputs")
    answers_back = artifacts.save_table(rows.select("doc_id", "y"), f"{out_dir}/answers")
    return inputs.join(answers_back, "doc_id")


def stage_splits(rows: DataFrame, k: int = HOLDOUT_K) -> DataFrame:
    """``(emoji, doc_id, y, split)`` over the given stage-2 rows only."""
    return sampling.last_positives_holdout(answer_targets(rows.select("doc_id", "y")), k)


def import_weight_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates the hand-written weight sheet and writes it as a trained model.

    The sheet becomes a model in the trained-model layout: ``weights`` with
    the emoji as label and the input emotion as term, ``heads`` with each
    emoji's bias. Returns ``(emoji, parameter, value)`` read back, 290 rows.
    """
    out_dir = out_dir or new_work_dir(spark, "head-model")
    params = weight_sheet_parameters(read_table(spark, tables_dir, "head_weights"))
    weights = params.where(F.col("parameter") != BIAS_ROW).select(
        F.col("emoji").alias("label"), F.col("parameter").alias("term"), F.col("value").alias("weight")
    )
    heads = params.where(F.col("parameter") == BIAS_ROW).select(
        F.col("emoji").alias("label"),
        F.col("value").alias("bias"),
        F.lit(0).cast("long").alias("epochs"),
        F.lit(False).alias("stopped"),
        F.lit(None).cast("double").alias("last_val_bce"),
    )
    artifacts.save_model(weights, heads, out_dir)
    w, h = artifacts.load_model(spark, out_dir)
    back_w = w.select(F.col("label").alias("emoji"), F.col("term").alias("parameter"), F.col("weight").alias("value"))
    back_b = h.select(F.col("label").alias("emoji"), F.lit(BIAS_ROW).alias("parameter"), F.col("bias").alias("value"))
    return back_w.unionByName(back_b)


def model_roundtrip(spark: SparkSession, tables_dir: str, version: str = "v2", out_dir: str | None = None) -> DataFrame:
    """Saves one model version (weights partitioned by label, plus heads) and reloads it."""
    out_dir = out_dir or new_work_dir(spark, "model")
    w = read_table(spark, tables_dir, "model_weights").where(F.col("version") == version)
    h = read_table(spark, tables_dir, "model_heads").where(F.col("version") == version)
    w = w.select("label", "term", "weight").dropDuplicates(["label", "term"])
    h = h.select("label", "bias", "epochs", "stopped", "last_val_bce").dropDuplicates(["label"])
    artifacts.save_model(w, h, out_dir)
    w2, h2 = artifacts.load_model(spark, out_dir)
    return w2.join(h2, "label").select("label", "term", "weight", "bias", "epochs", "stopped", "last_val_bce")


def ingest_labelled_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the raw labelled corpus, validates label cells and writes clean tables.

    Writes ``documents`` (every row, NULL text as empty, with its status),
    ``targets`` (long 0/1 targets of the ``ok`` rows), ``quarantine`` (the
    other rows with their status) and ``status_counts``. Status is ``ok``
    when all 29 label cells are 0 or 1, ``unlabelled`` when all are NULL,
    else ``invalid``. Nothing is deduplicated or reordered.
    """
    out_dir = out_dir or new_work_dir(spark, "ingested")
    ann = read_table(spark, tables_dir, "annotations")
    cells = [F.col(c) for c in CORPUS_LABEL_COLUMNS]
    n_valid = sum(F.when(c.isin(0, 1), 1).otherwise(0) for c in cells)
    n_null = sum(F.when(c.isNull(), 1).otherwise(0) for c in cells)
    k = len(CORPUS_LABEL_COLUMNS)
    status = (
        F.when(n_valid == k, F.lit(STATUS_OK))
        .when(n_null == k, F.lit(STATUS_UNLABELLED))
        .otherwise(F.lit(STATUS_INVALID))
    )
    docs = ann.select(
        F.col("row_id").alias("doc_id"),
        "comment_id",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        status.alias("status"),
        *CORPUS_LABEL_COLUMNS,
    )
    docs = artifacts.save_table(docs, f"{out_dir}/staged")
    artifacts.save_table(docs.select("doc_id", "comment_id", "text", "status"), f"{out_dir}/documents")
    ok = docs.where(F.col("status") == STATUS_OK)
    artifacts.save_table(sampling.unpivot_targets(ok, "doc_id", TRAINED_LABELS), f"{out_dir}/targets")
    artifacts.save_table(docs.where(F.col("status") != STATUS_OK), f"{out_dir}/quarantine")
    artifacts.save_table(docs.groupBy("status").agg(F.count(F.lit(1)).alias("rows")), f"{out_dir}/status_counts")
    return spark.read.parquet(f"{out_dir}/documents")


