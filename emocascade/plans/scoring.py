"""Batch scoring jobs: emotion probabilities and scores, and the full cascade.

All jobs score every annotations row with the saved stage-1 model (new
version unless stated) over the TF-IDF vectorizer fitted on the same rows.
The plan per job: one corpus pass to fit the document frequencies of the terms
that the model weighs, one corpus pass to score (one join against the
model-term table, then sums per document). The emoji head is inlined as
literals after the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.functions.labels import EMOJI, SCORED_EMOTIONS
from emocascade.functions.math import clip01, rounded_rescale, sigmoid
from emocascade.operators.head import DenseHead, best_output
from emocascade.operators.features import Vectorizer
from emocascade.operators.scoring import (
    ScoringSpec,
    explode_labels,
    label_map,
    logits,
    probabilities,
    scores,
)
from emocascade.plans.corpus import (
    NEW_VERSION,
    OLD_VERSION,
    corpus,
    hand_written_head,
    model_vectorizer,
    saved_model,
    scored,
)
from emocascade.sources.storage import new_work_dir


def corpus_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, p array<double>)``: stage-1 probabilities in scored order."""
    spec = scored(saved_model(spark, tables_dir, NEW_VERSION))
    vec = model_vectorizer(spark, tables_dir, [spec])
    z = logits(vec, corpus(spark, tables_dir), [spec])
    return z.select("doc_id", probabilities(F.col("z")).alias("p"))


def score_documents(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """``(doc_id, scores array<double>)`` for the given documents.

    The vectorizer is fitted on the whole corpus and the saved new model is
    used; only ``docs`` are scored.
    """
    spec = scored(saved_model(spark, tables_dir, NEW_VERSION))
    vec = model_vectorizer(spark, tables_dir, [spec])
    z = logits(vec, docs, [spec])
    return z.select("doc_id", scores(probabilities(F.col("z"))).alias("scores"))


def label_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each scored emotion for every corpus document."""
    p = corpus_probabilities(spark, tables_dir)
    return explode_labels(p, "doc_id", {"p": F.col("p")}, SCORED_EMOTIONS)


def rescaled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emotion scores ``clip(4p - 2, 0, 1)`` per document and emotion."""
    p = corpus_probabilities(spark, tables_dir)
    return explode_labels(p, "doc_id", {"score": scores(F.col("p"))}, SCORED_EMOTIONS)


def rounded_scores(spark: SparkSession, tables_dir: str, decimals=(0, 3)) -> DataFrame:
    """Scores rounded half-even before clipping, once per ``decimals`` value.

    At 0 decimals a score is binary: 1 only when p > 0.625.
    """
    p = corpus_probabilities(spark, tables_dir)
    def rounded(d: int):
        return lambda v: rounded_rescale(v, d)

    per_dec = F.array(
        *[F.struct(F.lit(d).alias("decimals"), F.transform("p", rounded(d)).alias("s")) for d in decimals]
    )
    by_dec = p.select("doc_id", F.explode(per_dec).alias("_d")).select(
        "doc_id", F.col("_d.decimals").alias("decimals"), F.col("_d.s").alias("s")
    )
    long = explode_labels(by_dec.withColumn("_k", F.struct("doc_id", "decimals")), "_k", {"score": F.col("s")}, SCORED_EMOTIONS)
    return long.select(
        F.col("_k.doc_id").alias("doc_id"), "label", F.col("_k.decimals").cast("int").alias("decimals"), "score"
    )


def score_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, scores array<double>)``: the 28 scores in scored order."""
    p = corpus_probabilities(spark, tables_dir)
    return p.select("doc_id", scores(F.col("p")).alias("scores"))


def score_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, scores map)``: emotion name to score at 3 decimals."""
    p = corpus_probabilities(spark, tables_dir)
    s = F.transform(scores(F.col("p")), lambda v: F.bround(v, 3))
    return p.select("doc_id", label_map(SCORED_EMOTIONS, s).alias("scores"))


def select_score_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score vectors without their first entry (admiration): 27 values."""
    v = score_vectors(spark, tables_dir)
    return v.select("doc_id", F.slice("scores", 2, len(SCORED_EMOTIONS) - 1).alias("x"))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and old model side by side at 3 decimals; only the new is rescaled.

    Both models are scored in one pass: their weights share one model-term
    table and one aggregate. ``old`` is NULL for a label the old version
    does not have.
    """
    new = saved_model(spark, tables_dir, NEW_VERSION)
    old = saved_model(spark, tables_dir, OLD_VERSION)
    old_labels = set(old.labels())
    specs = [scored(new, "zn"), scored(old, "zo")]
    z = logits(model_vectorizer(spark, tables_dir, specs), corpus(spark, tables_dir), specs)
    has_old = F.array(*[F.lit(lbl in old_labels) for lbl in SCORED_EMOTIONS])
    new_s = F.transform("zn", lambda v: F.bround(clip01(F.lit(4.0) * sigmoid(v) - F.lit(2.0)), 3))
    old_p = F.zip_with("zo", has_old, lambda v, ok: F.when(ok, F.bround(sigmoid(v), 3)))
    return explode_labels(z, "doc_id", {"new": new_s, "old": old_p}, SCORED_EMOTIONS)


def cascade(
    vec: Vectorizer,
    docs: DataFrame,
    spec: ScoringSpec,
    head: DenseHead,
    key: str = "doc_id",
    terms_table: DataFrame | None = None,
) -> DataFrame:
    """``(key, scores, pct array, best, best_pct)``: text to emotions to emoji.

    Stage 2 takes the rescaled, unrounded scores; the best emoji is picked
    on the rounded percents, ties to the earliest emoji.
    """
    z = logits(vec, docs, [spec], key=key, terms_table=terms_table)
    s = z.select(key, scores(probabilities(F.col(spec.name))).alias("scores"))
    pct = s.select(key, "scores", head.percentages(F.col("scores")).alias("pct"))
    return pct.select("*", best_output(F.col("pct"), head.outputs).alias("_b")).select(
        key, "scores", "pct", F.col("_b.best").alias("best"), F.col("_b.value").alias("best_pct")
    )


def text_to_emoji(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship cascade: best emoji and its percent for every document."""
    spec = scored(saved_model(spark, tables_dir, NEW_VERSION))
    vec = model_vectorizer(spark, tables_dir, [spec])
    out = cascade(vec, corpus(spark, tables_dir), spec, hand_written_head(spark, tables_dir))
    return out.select("doc_id", "best", F.col("best_pct").alias("pct"))


def text_to_emoji_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full cascade result: percent per emoji, keyed by emoji, and the best."""
    spec = scored(saved_model(spark, tables_dir, NEW_VERSION))
    vec = model_vectorizer(spark, tables_dir, [spec])
    head = hand_written_head(spark, tables_dir)
    out = cascade(vec, corpus(spark, tables_dir), spec, head)
    return out.select("doc_id", label_map(EMOJI, F.col("pct")).alias("pct"), "best")


def score_corpus_emotions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every document's emotion vector as the predicted stage-2 input.

    The table is keyed by doc_id and read back from where it was written.
    """
    out_dir = out_dir or new_work_dir(spark, "predicted-inputs")
    v = score_vectors(spark, tables_dir).select("doc_id", F.col("scores").alias("x"))
    v.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def cascade_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades the whole cascade against the hand-picked answers, per emoji.

    Only answered documents are scored (the vectorizer is still fitted on
    the whole corpus); binary head outputs are compared with the answers.
    """
    from emocascade.plans.evaluation import accuracy_report, binary, graded
    from emocascade.plans.labels import answers

    sheet = answers(spark, tables_dir)
    docs = corpus(spark, tables_dir).join(sheet.select("doc_id"), "doc_id", "left_semi")
    head = hand_written_head(spark, tables_dir)
    v = score_documents(spark, tables_dir, docs)
    preds = v.select("doc_id", binary(head.probabilities(F.col("scores"))).alias("pred"))
    return accuracy_report(graded(preds, sheet))


def emotion_label_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades stage 1 against the rater targets: confusion counts per emotion.

    Predictions are the binary scores (``4p - 2`` rounded to 0 decimals, so
    1 only when p > 0.625) of every corpus document under the new model;
    targets are the non-NULL label cells of the same annotations row. The
    join is per document on the wide label row, and the counts are one
    partially aggregated ``groupBy(label)``.
    """
    from emocascade.plans.evaluation import confusion
    from emocascade.sources.tables import read_table

    p = corpus_probabilities(spark, tables_dir)
    pred = p.select("doc_id", F.transform("p", lambda v: rounded_rescale(v, 0).cast("int")).alias("pred"))
    cells = read_table(spark, tables_dir, "annotations").select(
        F.col("row_id").alias("doc_id"), F.array(*[F.col(e).cast("int") for e in SCORED_EMOTIONS]).alias("y")
    )
    both = pred.join(cells, "doc_id")
    long = explode_labels(both, "doc_id", {"pred": F.col("pred"), "y": F.col("y")}, SCORED_EMOTIONS)
    counts = confusion(long.where(F.col("y").isNotNull()).withColumnRenamed("label", "emoji"))
    return counts.withColumnRenamed("emoji", "label")
