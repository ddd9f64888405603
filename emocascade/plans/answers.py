"""Jobs that make more of the few hand-picked emoji answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.functions.labels import EMOJI
from emocascade.functions.text import words
from emocascade.operators.answers import spread_answers
from emocascade.operators.head import best_output
from emocascade.operators.ordered import dense_index
from emocascade.plans.corpus import NEW_VERSION, corpus, hand_written_head, model_vectorizer, saved_model, scored
from emocascade.plans.scoring import cascade
from emocascade.sources.tables import read_table

FOLDS = 5


def comment_words(annotations: DataFrame) -> DataFrame:
    """``(key, row_id, words)``: each comment with the distinct words of its first row."""
    first = annotations.groupBy(F.col("comment_id").alias("key")).agg(F.min_by(F.struct("row_id", "text"), "row_id").alias("c"))
    return first.select("key", "c.row_id", F.array_distinct(words(F.col("c.text"))).alias("words"))


def comment_answers(annotations: DataFrame, emoji_answers: DataFrame) -> DataFrame:
    """``(key, marks array<boolean>, weights array<double>)`` of comments whose latest answer has an emoji.

    The latest answer to any of a comment's rows holds; its emoji share a weight of 1.
    """
    marks = F.array(*[F.coalesce(F.col(e) == 1, F.lit(False)) for e in EMOJI])
    rows = annotations.select("row_id", F.col("comment_id").alias("key"))
    latest = emoji_answers.join(rows, "row_id").groupBy("key").agg(F.max_by(marks, F.struct("labelled_at", "answer_id")).alias("marks"))
    n = F.size(F.filter("marks", lambda m: m))
    weights = F.transform("marks", lambda m: m.cast("double") / n)
    return latest.where(n > 0).select("key", "marks", weights.alias("weights"))


def likeliest(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The emoji of the largest weight, the earliest among equals."""
    best = weights.select(*keys, best_output(F.col("weights"), EMOJI).alias("b"))
    return best.select(*keys, F.col("b.best").alias("emoji"), F.col("b.value").alias("probability"))


def spread_emoji_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest emoji of every comment that nobody has answered, from the words of those answered."""
    annotations = read_table(spark, tables_dir, "annotations")
    answers = comment_answers(annotations, read_table(spark, tables_dir, "emoji_answers"))
    found = spread_answers(comment_words(annotations), answers.withColumn("run", F.lit(0)), len(EMOJI))
    return likeliest(found, ["key"]).withColumnRenamed("key", "comment_id")


def emoji_route_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do emotions or plain words predict unseen emoji answers better? Counts per emoji and route.

    Every answered comment is predicted by both routes: from the words of the other
    folds' answers, and by the cascade from text over emotions to emoji.
    """
    annotations = read_table(spark, tables_dir, "annotations")
    comments = comment_words(annotations)
    answers = comment_answers(annotations, read_table(spark, tables_dir, "emoji_answers"))
    answered = answers.join(comments.select("key", "row_id"), "key")
    answered = answered.join(dense_index(answered, "row_id", "number"), "row_id")
    answered = answered.select("key", "row_id", "marks", "weights", (F.col("number") % FOLDS).cast("int").alias("fold"))
    runs = F.explode(F.array(*map(F.lit, range(FOLDS)))).alias("run")
    given = answered.select("key", "weights", "fold", runs).where("run <> fold")
    spread = likeliest(spread_answers(comments, given, len(EMOJI), range(FOLDS)), ["run", "key"])
    by_words = answered.join(spread, (F.col("fold") == F.col("run")) & (answered["key"] == spread["key"]))
    spec = scored(saved_model(spark, tables_dir, NEW_VERSION))
    docs = corpus(spark, tables_dir).join(answered.select(F.col("row_id").alias("doc_id")), "doc_id", "left_semi")
    best = cascade(model_vectorizer(spark, tables_dir, [spec]), docs, spec, hand_written_head(spark, tables_dir))
    by_emotions = answered.join(best.select(F.col("doc_id").alias("row_id"), F.col("best").alias("emoji")), "row_id")
    picked = by_words.select("marks", "emoji", F.lit("words").alias("route")).unionByName(
        by_emotions.select("marks", "emoji", F.lit("emotions").alias("route"))
    )
    cells = F.explode(F.arrays_zip(F.array(*map(F.lit, EMOJI)).alias("name"), F.col("marks").alias("mark"))).alias("c")
    named = F.col("emoji") == F.col("c.name")
    counts = picked.select("route", "emoji", cells).groupBy(F.col("c.name").alias("emoji"), "route").agg(
        F.count_if("c.mark").alias("n_answers"), F.count_if(named).alias("n_predicted"), F.count_if(named & F.col("c.mark")).alias("n_hits")
    )
    routes = F.explode(F.array(F.lit("words"), F.lit("emotions"))).alias("route")
    every = spark.createDataFrame([(e,) for e in EMOJI], "emoji string").select("emoji", routes)
    return every.join(counts, ["emoji", "route"], "left").na.fill(0)
