"""Reports over ratings, prompts and the saved emotion model.

They answer the questions that come up around the classifier: do raters agree,
when does training stop paying off, where should each emotion's cut-off lie,
which terms made a prediction, and how do moods and prompt delays develop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emocascade.functions.labels import CORPUS_LABEL_COLUMNS, SCORED_EMOTIONS
from emocascade.functions.text import phrases, words
from emocascade.operators.head import best_output
from emocascade.operators.ordered import keys_at
from emocascade.operators.scoring import explode_labels, label_biases, logits, model_terms, probabilities, scores
from emocascade.operators.features import term_frequency
from emocascade.operators.training import stopping_checks
from emocascade.plans.corpus import NEW_VERSION, corpus, model_vectorizer, saved_model, scored
from emocascade.plans.scoring import corpus_probabilities
from emocascade.sources.tables import distinct_prompts, read_table

CHECK_SPACING = 1000
CUTOFF_STEPS = 1000


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At which check each label would stop, on one check per calendar month.

    The loss of a check is that of a constant prediction of 0.1 on the month's
    ratings, so the history follows how often raters gave the label. A label
    stops at the first check that does not beat the one before at 4 decimals.
    """
    ann = read_table(spark, tables_dir, "annotations")
    month = F.date_trunc("month", "created_utc").alias("month")
    cells = [F.sum(F.col(c).cast("long")).alias(f"pos_{c}") for c in CORPUS_LABEL_COLUMNS]
    cells += [F.count(c).alias(f"n_{c}") for c in CORPUS_LABEL_COLUMNS]
    monthly = ann.groupBy(month).agg(*cells)
    pos, n = (F.array(*[F.col(f"{p}_{c}") for c in CORPUS_LABEL_COLUMNS]) for p in ("pos", "n"))
    long = explode_labels(monthly, "month", {"pos": pos, "n": n}, CORPUS_LABEL_COLUMNS)
    loss = -(F.col("pos") * F.log(F.lit(0.1)) + (F.col("n") - F.col("pos")) * F.log(F.lit(0.9))) / F.col("n")
    check = F.row_number().over(Window.partitionBy("label").orderBy("month")) - 1
    history = long.select(
        "label",
        (check * CHECK_SPACING).cast("long").alias("epoch"),
        F.when(F.col("n") > 0, loss).alias("val_bce"),
    )
    return stopping_checks(history)


def rater_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comment and label, how many raters judged it and how many marked it.

    A rater who submitted a comment twice counts once; a rating without a rater
    counts as a rater of its own.
    """
    ann = read_table(spark, tables_dir, "annotations")
    marks = [F.col(c).cast("int").alias(c) for c in CORPUS_LABEL_COLUMNS]
    named = ann.where(F.col("rater_id").isNotNull()).groupBy("comment_id", "rater_id")
    named = named.agg(*[F.max(m).alias(c) for m, c in zip(marks, CORPUS_LABEL_COLUMNS)]).drop("rater_id")
    raters = named.unionByName(ann.where(F.col("rater_id").isNull()).select("comment_id", *marks))
    counts = raters.groupBy("comment_id").agg(
        F.array(*[F.count(c) for c in CORPUS_LABEL_COLUMNS]).alias("n"),
        F.array(*[F.count_if(F.col(c) == 1) for c in CORPUS_LABEL_COLUMNS]).alias("m"),
    )
    long = explode_labels(counts, "comment_id", {"n_raters": F.col("n"), "n_marked": F.col("m")}, CORPUS_LABEL_COLUMNS)
    majority = (2 * F.col("n_marked") > F.col("n_raters")).cast("int").alias("majority")
    return long.where(F.col("n_raters") > 0).select("*", majority)


def prompt_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and day of arrival, prompts received and their delay since typing.

    Repeated deliveries count in ``n_deliveries`` only. The median is exact: its
    two middle delays are looked up by position, without gathering a session.
    """
    by = ["session_id", "day"]
    delay = F.unix_micros("received_at") - F.unix_micros("typed_at")
    received = read_table(spark, tables_dir, "prompts").select(
        "session_id", F.to_date("received_at").alias("day"), "prompt_id", delay.alias("delay")
    )
    prompts = received.groupBy(*by, "prompt_id").agg(F.count(F.lit(1)).alias("copies"), F.first("delay").alias("delay"))
    totals = prompts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_prompts"),
        F.sum("copies").alias("n_deliveries"),
        (F.avg("delay") / 1e6).alias("mean_delay_s"),
        (F.max("delay") / 1e6).alias("max_delay_s"),
    )
    middle = F.array_distinct(F.array(F.expr("(n_prompts + 1) div 2"), F.expr("n_prompts div 2 + 1")))
    found = keys_at(prompts, by, "delay", totals.select(*by, F.explode(middle).alias("at")))
    medians = found.groupBy(*by).agg((F.avg("delay") / 1e6).alias("median_delay_s"))
    return totals.join(medians, by).select(
        *by, "n_prompts", "n_deliveries", "mean_delay_s", "median_delay_s", "max_delay_s"
    )


def forum_mood_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of each emotion over a forum's comments, month by month.

    A comment counts once, as its first row has it, however often it was rated.
    """
    ann = read_table(spark, tables_dir, "annotations")
    first = ann.groupBy("comment_id").agg(F.min_by(F.struct("row_id", "forum", "created_utc"), "row_id").alias("c"))
    month = F.to_date(F.date_trunc("month", "c.created_utc")).alias("month")
    first = first.select(F.col("c.row_id").alias("doc_id"), F.col("c.forum").alias("forum"), month)
    docs = corpus(spark, tables_dir).join(first.select("doc_id"), "doc_id", "left_semi")
    spec = scored(saved_model(spark, tables_dir, NEW_VERSION))
    z = logits(model_vectorizer(spark, tables_dir, [spec]), docs, [spec])
    s = z.select("doc_id", scores(probabilities(F.col("z"))).alias("s")).join(first, "doc_id")
    means = s.groupBy("forum", "month").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.array(*[F.avg(F.col("s")[i]) for i in range(len(SCORED_EMOTIONS))]).alias("means"),
    )
    long = explode_labels(
        means.withColumn("k", F.struct("forum", "month", "n_comments")), "k", {"mean_score": F.col("means")}, SCORED_EMOTIONS
    )
    return long.select("k.forum", "k.month", "label", "k.n_comments", "mean_score")


def tune_emotion_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability cut-off, in steps of 0.001, that gives each emotion its best F1.

    Ratings are first counted per emotion and rounded probability; the cut-offs
    are compared on those counts. Ties go to the smaller cut-off. An emotion
    that no rater marked has no best cut-off and gets NULLs.
    """
    cells = read_table(spark, tables_dir, "annotations").select(
        F.col("row_id").alias("doc_id"), F.array(*[F.col(e).cast("int") for e in SCORED_EMOTIONS]).alias("y")
    )
    both = corpus_probabilities(spark, tables_dir).join(cells, "doc_id")
    long = explode_labels(both, "doc_id", {"p": F.col("p"), "y": F.col("y")}, SCORED_EMOTIONS)
    step = F.round(F.bround("p", 3) * CUTOFF_STEPS).cast("int").alias("step")
    counts = long.where(F.col("y").isNotNull()).groupBy("label", step).agg(
        F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg")
    )
    names = spark.createDataFrame([(e,) for e in SCORED_EMOTIONS], "label string")
    steps = names.select("label", F.explode(F.sequence(F.lit(0), F.lit(CUTOFF_STEPS))).alias("step"))
    above = Window.partitionBy("label").orderBy(F.desc("step"))
    total = F.sum("pos").over(Window.partitionBy("label"))
    tried = steps.join(counts, ["label", "step"], "left").select(
        "label", "step", F.sum("pos").over(above).alias("tp"), F.sum("neg").over(above).alias("fp"), total.alias("n_pos")
    )
    tp, fp = F.coalesce("tp", F.lit(0)), F.coalesce("fp", F.lit(0))
    f1 = 2 * tp / (tp + fp + F.col("n_pos"))
    best = tried.where(F.col("n_pos") > 0).groupBy("label").agg(
        F.max(F.struct(f1.alias("f1"), (-F.col("step")).alias("order"), tp.alias("tp"), fp.alias("fp"), "n_pos")).alias("b")
    )
    return names.join(best, "label", "left").select(
        "label",
        (-F.col("b.order") / CUTOFF_STEPS).alias("cutoff"),
        "b.tp",
        "b.fp",
        (F.col("b.n_pos") - F.col("b.tp")).alias("fn"),
        "b.f1",
    )


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prompt's strongest emotion and the terms that speak for and against it.

    ``contributions`` are the terms' shares of the emotion's logit, largest
    first; with the emotion's bias they add up to it.
    """
    spec = scored(saved_model(spark, tables_dir, NEW_VERSION))
    vec = model_vectorizer(spark, tables_dir, [spec])
    prompts = distinct_prompts(read_table(spark, tables_dir, "prompts"))
    size = len(SCORED_EMOTIONS)
    shares = F.array(*[F.col("tf") * F.col("idf") * F.col(f"z_{i}") for i in range(size)]).alias("shares")
    found = term_frequency(prompts, "prompt_id").join(model_terms(vec, [spec]), "term").select("prompt_id", "term", shares)
    sums = found.groupBy("prompt_id").agg(
        F.array(*[F.sum(F.col("shares")[i]) for i in range(size)]).alias("sums"),
        F.collect_list(F.struct("term", "shares")).alias("found"),
    )
    biases = label_biases(spec.model, SCORED_EMOTIONS)
    z = F.array(*[F.coalesce(F.col("sums")[i], F.lit(0.0)) + F.lit(b) for i, b in enumerate(biases)])
    best = prompts.select("prompt_id").join(sums, "prompt_id", "left").withColumn("b", best_output(z, SCORED_EMOTIONS))
    place = F.array_position(F.array(*[F.lit(e) for e in SCORED_EMOTIONS]), F.col("b.best")).cast("int")
    share = F.transform("found", lambda t: F.struct((-F.element_at(t["shares"], F.col("place"))).alias("c"), t["term"].alias("term")))
    told = best.withColumn("place", place).select(
        "prompt_id", "b", F.array_sort(F.filter(share, lambda t: t["c"] != 0)).alias("told")
    )
    return told.select(
        "prompt_id",
        F.col("b.best").alias("label"),
        F.col("b.value").alias("logit"),
        F.coalesce(F.transform("told", lambda t: t["term"]), F.array().cast("array<string>")).alias("terms"),
        F.coalesce(F.transform("told", lambda t: -t["c"]), F.array().cast("array<double>")).alias("contributions"),
    )


def emotion_phrases(spark: SparkSession, tables_dir: str, n: int = 3, top: int = 20) -> DataFrame:
    """The ``top`` phrases of up to ``n`` words that set each emotion's texts apart.

    ``lift`` is the share of the emotion's texts with the phrase less its share
    among the other texts. Ranking compares the exact fractions; each task keeps
    its own best phrases, so no task sees a whole vocabulary.
    """
    y = F.array(*[F.col(e).cast("int") for e in SCORED_EMOTIONS]).alias("y")
    docs = read_table(spark, tables_dir, "annotations").select("text", y)
    size = range(len(SCORED_EMOTIONS))
    per_label = [F.count_if(F.col("y")[i] == 1).alias(f"p{i}") for i in size]
    per_label += [F.count_if(F.col("y")[i] == 0).alias(f"q{i}") for i in size]
    totals = docs.agg(*per_label).first()
    found = docs.select("y", words(F.col("text")).alias("w")).select("y", F.explode(F.array_distinct(phrases("w", n))).alias("phrase"))
    counts = found.groupBy("phrase").agg(*per_label)
    cells = F.array(*[
        F.struct(
            F.lit(e).alias("label"),
            F.col(f"p{i}").alias("pos_docs"),
            F.col(f"q{i}").alias("neg_docs"),
            F.lit(totals[f"p{i}"]).cast("long").alias("p"),
            F.lit(totals[f"q{i}"]).cast("long").alias("q"),
        )
        for i, e in enumerate(SCORED_EMOTIONS)
        if totals[f"p{i}"] and totals[f"q{i}"]
    ] or [F.lit(None).cast("struct<label:string,pos_docs:bigint,neg_docs:bigint,p:bigint,q:bigint>")])
    long = counts.select("phrase", F.explode(cells).alias("c")).select("phrase", "c.*")
    long = long.where(F.col("pos_docs") + F.col("neg_docs") > 0)
    whole = "decimal(19,0)"
    exact = F.col("pos_docs").cast(whole) * F.col("q").cast(whole) - F.col("neg_docs").cast(whole) * F.col("p").cast(whole)
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("exact"), "phrase"))
    ranked = long.withColumn("exact", exact).withColumn("rank", rank).where(F.col("rank") <= top)
    lift = F.col("pos_docs") / F.col("p") - F.col("neg_docs") / F.col("q")
    return ranked.select("label", "rank", "phrase", "pos_docs", "neg_docs", lift.alias("lift"))
