"""Spreads a few hand-picked answers to all texts, by naive Bayes and expectation maximisation.

Answered texts say which words go with which answer. That gives every other text a
probability for each answer, and these texts then count as answered in part, which
brings in words that no answered text has. The rounds end once nothing moves.

Several runs share each round: a run sees its own set of answers, so answers can be
hidden from it and predicted. Texts and words are dealt out by text once; a round ships only
sums per word. Its weights replace those of earlier rounds, so the disk that they take does not
grow with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emocascade.operators.features import BROADCAST_BYTES
from emocascade.sources.storage import cut_lineage, new_work_dir, release_shuffles

TOLERANCE = 0.001
#: A round reads the weights of the round before from one folder and writes its own to the other.
FOLDERS = 2


def _sums(values: Column, size: int) -> Column:
    return F.array(*[F.sum(values[i]) for i in range(size)])


def _total(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def spread_answers(
    texts: DataFrame, answers: DataFrame, n_answers: int, runs: Sequence[int] = (0,), tolerance: float = TOLERANCE
) -> DataFrame:
    """``(run, key, weights)``: each run's probabilities for the texts that it has no answer to.

    ``texts`` is ``(key, words)`` with the distinct words of each text. ``answers`` is
    ``(run, key, weights)``: the given weights of the ``n_answers`` answers. Words and answers
    start from a count of one. A run ends when none of its weights moves by more
    than ``tolerance``; texts without words get the shares of the answers.
    """
    spark = texts.sparkSession
    texts = cut_lineage(texts.select("key", "words"))
    posts = texts.select("key", F.explode("words").alias("word")).repartition("key").persist(StorageLevel.DISK_ONLY)
    n_words, word_bytes = posts.select("word").distinct().agg(F.count("word"), F.sum(F.octet_length("word"))).first()
    small = len(runs) * ((word_bytes or 0) + n_words * (8 * n_answers + 24)) <= BROADCAST_BYTES
    nothing = F.array(*[F.lit(0.0)] * n_answers)
    every = texts.select("key", F.size("words").alias("size"), F.explode(F.array(*map(F.lit, runs))).alias("run"))
    state = every.join(answers.select("run", "key", F.col("weights").alias("given")), ["run", "key"], "left")
    state = state.select("run", "key", "size", F.coalesce("given", nothing).alias("weights"), F.col("given").isNotNull().alias("given"))
    state = cut_lineage(state)
    # The columns are the same in every round, and built once.
    sums = [
        _sums(F.col("weights"), n_answers).alias("weight"),
        _sums(F.transform("weights", lambda w: w * F.col("size")), n_answers).alias("in_words"),
    ]
    by_word = F.transform(_sums(F.col("weights"), n_answers), lambda s: F.log(s + 1)).alias("log")
    by_text = _sums(F.col("log"), n_answers).alias("told")
    prior = F.transform("weight", lambda w: F.log((w + 1) / (_total("weight") + n_answers)))
    words = F.transform("in_words", lambda w: F.log(w + n_words) * F.col("size"))
    logs = F.zip_with(F.zip_with(prior, words, lambda p, w: p - w), F.coalesce("told", nothing), lambda a, t: a + t)
    # The largest term is taken out, so that none overflows.
    shares = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    new = F.transform("shares", lambda x: x / _total("shares"))
    moved = F.array_max(F.zip_with("weights", "new", lambda a, b: F.abs(a - b))).alias("moved")
    found_columns = ["run", "key", "size", F.col("new").alias("weights"), "given", moved]
    weighted = _total("weights") > 0
    given, found = state.where("given"), state.where("NOT given")
    active, ended, number = list(runs), [], 0
    folder = new_work_dir(spark, "answers")
    while active:
        asked = found.select("run", "key", "size", "weights", "given").where(F.col("run").isin(active))
        current = given.where(F.col("run").isin(active)).unionByName(asked)
        totals = F.broadcast(current.groupBy("run").agg(*sums))
        seen = posts.join(current.where(weighted), "key").groupBy("run", "word").agg(by_word)
        told = posts.join(F.broadcast(seen) if small else seen, "word").groupBy("run", "key").agg(by_text)
        asked = asked.join(told, ["run", "key"], "left").join(totals, "run")
        asked = asked.withColumn("logs", logs).withColumn("shares", shares).withColumn("new", new)
        following, path = asked.select(found_columns), f"{folder}/{number % FOLDERS}"
        following.write.mode("overwrite").parquet(path)
        release_shuffles(spark)
        found, number = spark.read.schema(following.schema).parquet(path), number + 1
        moves = dict(found.groupBy("run").agg(F.max("moved")).collect())
        done = [run for run in active if moves.get(run, 0.0) <= tolerance]
        active = [run for run in active if run not in done]
        if done:
            last = found.where(F.col("run").isin(done)).select("run", "key", "weights")
            # Later rounds write over the folder.
            ended.append(cut_lineage(last) if active else last)
    posts.unpersist()
    return reduce(DataFrame.union, ended)
