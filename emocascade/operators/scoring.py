"""Stage-1 scoring: per-label logistic models over TF-IDF features.

A model is stored long, ``weights(label, term, weight)`` plus
``heads(label, bias, epochs, stopped, last_val_bce)``. To score, the weights
are pivoted to one row per term with one column per label and pre-joined
with the IDF, so every document term is joined exactly once, whatever the
number of labels. The model-term table is model-sized; AQE broadcasts it
when its measured size is small, and otherwise the join stays sort-merge.

Per-document sums are a ``groupBy(key)`` with one ``sum`` per label; on
documents hash-partitioned by key it needs no further exchange when the
model-term join is broadcast. The join is a left join from the document
terms, and a document without terms keeps one empty row, so every document
is scored (``p`` of its bias alone) without a second pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emocascade.functions.math import rescale, sigmoid
from emocascade.operators.features import Vectorizer, term_lists, term_side


@dataclass(frozen=True)
class LinearModel:
    """One logistic model per label, stored long (see module docstring)."""

    weights: DataFrame
    heads: DataFrame

    def labels(self) -> list[str]:
        return sorted(r[0] for r in self.heads.select("label").distinct().collect())


def model_version(model_weights: DataFrame, model_heads: DataFrame, version: str) -> LinearModel:
    """Selects one saved version; rows repeating a key are copies and collapse."""
    w = (
        model_weights.where(F.col("version") == version)
        .select("label", "term", "weight")
        .dropDuplicates(["label", "term"])
    )
    h = (
        model_heads.where(F.col("version") == version)
        .select("label", "bias", "epochs", "stopped", "last_val_bce")
        .dropDuplicates(["label"])
    )
    return LinearModel(weights=w, heads=h)


def label_biases(model: LinearModel, labels: Sequence[str]) -> list[float]:
    """Bias per label, in ``labels`` order; a label without a head has bias 0.

    Reads at most one row per label, a bound fixed by the label set.
    """
    rows = (
        model.heads.where(F.col("label").isin(list(labels)))
        .select("label", "bias")
        .distinct()
        .collect()
    )
    found: dict[str, float] = {}
    for label, bias in rows:
        if label in found and found[label] != bias:
            raise ValueError(f"model has conflicting biases for label {label!r}")
        found[label] = float(bias)
    return [found.get(lbl, 0.0) for lbl in labels]


def _wide_weights(model: LinearModel, labels: Sequence[str], prefix: str) -> DataFrame:
    wide = (
        model.weights.where(F.col("label").isin(list(labels)))
        .groupBy("term")
        .pivot("label", list(labels))
        .agg(F.first("weight"))
    )
    return wide.select(
        "term", *[F.coalesce(F.col(f"`{lbl}`"), F.lit(0.0)).alias(f"{prefix}{i}") for i, lbl in enumerate(labels)]
    )


@dataclass(frozen=True)
class ScoringSpec:
    """A model to score with, the labels to score, and its column prefix."""

    model: LinearModel
    labels: tuple[str, ...]
    name: str
    use_bias: bool = True


def weighed_terms(specs: Sequence[ScoringSpec]) -> DataFrame:
    """``(term)``: the distinct terms that the models have weights for."""
    return reduce(DataFrame.union, [s.model.weights.select("term") for s in specs]).distinct()


def model_terms(vectorizer: Vectorizer, specs: Sequence[ScoringSpec]) -> DataFrame:
    """``(term, idf, <name>_<i> ...)`` for vocabulary terms that any model weighs.

    Marked for broadcast if the models' terms show that it is small.
    """
    table = None
    for spec in specs:
        wide = _wide_weights(spec.model, spec.labels, f"{spec.name}_")
        table = wide if table is None else table.join(wide, "term", "full")
    cols = [c for c in table.columns if c != "term"]
    table = table.select("term", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])
    known, numbers = weighed_terms(specs), 1 + len(cols)
    joined = vectorizer.idf.select("term", "idf").join(term_side(table, known, numbers), "term")
    return term_side(joined, known, numbers)


def logits(
    vectorizer: Vectorizer,
    docs: DataFrame,
    specs: Sequence[ScoringSpec],
    key: str = "doc_id",
    terms_table: DataFrame | None = None,
) -> DataFrame:
    """``(key, <name> array<double>)``: per-document logits for each spec.

    ``z = sum(idf / n_terms * weight) + bias`` over every occurrence of a
    vocabulary term in the document, with ``n_terms`` counting all of its terms.
    ``terms_table`` may pass a precomputed :func:`model_terms` table.
    """
    mt = terms_table if terms_table is not None else model_terms(vectorizer, specs)
    terms = term_lists(docs, key, vectorizer.ngram_mode).select(key, "n_terms", F.explode_outer("terms").alias("term"))
    zcols = [f"{s.name}_{i}" for s in specs for i in range(len(s.labels))]
    x = F.col("idf") / F.col("n_terms")
    weighted = terms.join(mt, "term", "left")
    contrib = weighted.select(key, *[F.coalesce(x * F.col(c), F.lit(0.0)).alias(c) for c in zcols])
    sums = contrib.groupBy(key).agg(*[F.sum(c).alias(c) for c in zcols])
    out = [F.col(key)]
    for s in specs:
        biases = label_biases(s.model, s.labels) if s.use_bias else [0.0] * len(s.labels)
        out.append(
            F.array(*[F.col(f"{s.name}_{i}") + F.lit(b) for i, b in enumerate(biases)]).alias(s.name)
        )
    return sums.select(*out)


def probabilities(z: Column) -> Column:
    """Clipped-logit sigmoid applied to every element of a logit array."""
    return F.transform(z, lambda v: sigmoid(v))


def scores(p: Column) -> Column:
    return F.transform(p, lambda v: rescale(v))


def explode_labels(df: DataFrame, key: str, arrays: dict[str, Column], labels: Sequence[str]) -> DataFrame:
    """Long form: one row per key and label from positional arrays."""
    lab = F.array(*[F.lit(lbl) for lbl in labels])
    zipped = F.arrays_zip(lab.alias("label"), *[c.alias(n) for n, c in arrays.items()])
    return df.select(key, F.explode(zipped).alias("_z")).select(
        key, F.col("_z.label").alias("label"), *[F.col(f"_z.{n}").alias(n) for n in arrays]
    )


def label_map(labels: Sequence[str], values: Column) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(lbl) for lbl in labels]), values)
