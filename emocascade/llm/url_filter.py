"""Judges urls by rules, and by gradient-boosted trees where no rule fits.

Rules name a host and the start of a path, and hold for all subdomains. Their
verdicts are the labels that the trees learn from: length, depth, shares of digits,
entropy, numbers of parameters, and how often urls under the same host suffix were
blocked. A url without a rule gets the trees' verdict.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.sources.tables import read_table

#: Labelled urls that the trees are fitted on at most, chosen by a hash of the url.
TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 4


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """``(host, path)``: the host with A-Z lower-cased; both empty without a ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as ``(name, verdict)``, or NULL."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    text = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    letters = F.split(text, "")
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / length
    parts = F.transform(F.array_distinct(letters), lambda c: F.when(c == "", 0.0).otherwise(-share(c) * F.log2(share(c))))
    return {
        "length": F.length(text),
        "host_length": F.length(host),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "host_depth": F.regexp_count(host, F.lit("[.]")),
        "digits": F.regexp_count(text, F.lit("[0-9]")) / length,
        "host_digits": F.regexp_count(host, F.lit("[0-9-]")),
        "parameters": F.regexp_count(text, F.lit("[?&][^=&#]+=")),
        "entropy": F.aggregate(parts, F.lit(0.0), lambda a, b: a + b),
        "dotted_end": F.rlike(path, F.lit("[.][a-z]+$")).cast("int"),
    }


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``pages`` without its other columns: ``page_id, host, path, rule, verdict, block_chance``.

    ``rule`` is the longest fitting rule's name, or NULL; ``verdict`` is the rule's, else
    ``block`` where the trees put the chance above one half. NULL urls and such without
    ``://`` have an empty host and path. Repeated rows get equal verdicts. If the rules
    fit no url, or all with one verdict, there is nothing to learn: other urls are allowed.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    table = parsed.withColumns(features | {"found": matching_rule(F.col("host"), F.col("path"), rules)})
    table = table.withColumns(
        {"suffix": F.substring_index("host", ".", -1), "label": (F.col("found.verdict") == "block").cast("double")}
    )
    # A suffix whose rules all agree says nothing about its other urls, and a url's own label nothing about itself.
    # The rate is smoothed towards one half, so rare suffixes say little.
    rates = table.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("label").alias("judged"))
    rate = F.expr("(blocked - coalesce(label, 0) + 5) / (judged - if(label IS NULL, 0, 1) + 10)")
    mixed = (F.col("blocked") > 0) & (F.col("blocked") < F.col("judged"))
    table = table.join(rates, "suffix").withColumn("suffix_rate", F.when(mixed, rate).otherwise(0.5))
    inputs = VectorAssembler(inputCols=[*features, "suffix_rate"], outputCol="features").transform(table)
    known = inputs.where("label is not null").orderBy(F.xxhash64("url"), "page_id").limit(training_rows)
    known = known.select("features", "label").persist()
    if known.select("label").distinct().count() == 2:
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, maxMemoryInMB=64).fit(known)
        chance = vector_to_array("probability")[1]
        judged = trees.transform(inputs).withColumn("block_chance", chance)
    else:
        judged = inputs.withColumn("block_chance", F.lit(0.0))
    known.unpersist()
    by_trees = F.when(F.col("block_chance") > 0.5, "block").otherwise("allow")
    verdict = F.coalesce("found.verdict", by_trees).alias("verdict")
    return judged.select("page_id", "host", "path", F.col("found.name").alias("rule"), verdict, "block_chance")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
