"""Stage 2: a dense logistic head from emotion scores to emoji.

The head has one weight per (input emotion, emoji) and one bias per emoji:
290 numbers for 28 inputs and 10 emoji. Like an MLlib model it lives on the
driver as plain floats (its size is fixed by the label sets and checked
when it is loaded), and scoring inlines it as literal expressions, so the
per-row dot products run inside whole-stage codegen with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emocascade.functions.labels import BIAS_ROW, EMOJI, SCORED_EMOTIONS
from emocascade.functions.math import percent, sigmoid


@dataclass(frozen=True)
class DenseHead:
    inputs: tuple[str, ...]
    outputs: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]  # weights[i][j]: input i, output j
    bias: tuple[float, ...]

    def logits(self, x: Column) -> list[Column]:
        """One logit column per output for input vector ``x`` (input order)."""
        out = []
        for j in range(len(self.outputs)):
            z = None
            for i in range(len(self.inputs)):
                term = F.element_at(x, i + 1) * F.lit(self.weights[i][j])
                z = term if z is None else z + term
            out.append(z + F.lit(self.bias[j]))
        return out

    def probabilities(self, x: Column) -> Column:
        """``array<double>`` of unclipped sigmoid outputs, in output order."""
        return F.array(*[sigmoid(z, clip=None) for z in self.logits(x)])

    def percentages(self, x: Column) -> Column:
        return F.transform(self.probabilities(x), lambda p: percent(p))

    def to_long(self, spark) -> DataFrame:
        """``(emoji, parameter, value)``: weights by input name, then ``bias``."""
        rows = []
        for j, out in enumerate(self.outputs):
            for i, inp in enumerate(self.inputs):
                rows.append((out, inp, float(self.weights[i][j])))
            rows.append((out, BIAS_ROW, float(self.bias[j])))
        return spark.createDataFrame(rows, "emoji string, parameter string, value double")


def weight_sheet_parameters(
    sheet: DataFrame,
    inputs: Sequence[str] = SCORED_EMOTIONS,
    outputs: Sequence[str] = EMOJI,
    name_col: str = "emotion",
    null_as_zero: bool = False,
) -> DataFrame:
    """Validates a hand-written weight sheet and returns it long.

    The sheet has one row per input name and exactly one other row (the
    bias), and one column per output. Row order does not matter. The check is
    a single aggregate; the job fails on a missing, repeated or unknown row,
    and on a NULL cell unless ``null_as_zero`` reads such a cell as weight 0.
    Output: ``(emoji, parameter, value)`` with parameter the input name or
    ``'bias'``.
    """
    name = F.col(name_col)
    is_input = name.isin(list(inputs))
    checks = [F.count(F.lit(1)).alias("rows"), F.count_if(~is_input | name.isNull()).alias("others")]
    checks += [F.count_if(name == F.lit(n)).alias(f"n_{k}") for k, n in enumerate(inputs)]
    checks += [F.count_if(F.col(c).isNull()).alias(f"null_{k}") for k, c in enumerate(outputs)]
    stats = sheet.agg(*checks).first()
    problems = []
    missing = [n for k, n in enumerate(inputs) if stats[f"n_{k}"] != 1]
    if missing:
        problems.append(f"inputs not present exactly once: {missing}")
    if stats["others"] != 1:
        problems.append(f"expected exactly one bias row, found {stats['others']}")
    nulls = [c for k, c in enumerate(outputs) if stats[f"null_{k}"]]
    if nulls and not null_as_zero:
        problems.append(f"NULL cells in columns {nulls}")
    if problems:
        raise ValueError("invalid weight sheet: " + "; ".join(problems))
    parameter = F.when(is_input, name).otherwise(F.lit(BIAS_ROW))
    cells = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if null_as_zero else F.col(c).cast("double") for c in outputs]
    return sheet.select(parameter.alias("parameter"), *cells).unpivot(
        "parameter", list(outputs), "emoji", "value"
    ).select("emoji", "parameter", "value")


def head_from_parameters(
    params: DataFrame,
    inputs: Sequence[str] = SCORED_EMOTIONS,
    outputs: Sequence[str] = EMOJI,
) -> DenseHead:
    """Builds a head from ``(emoji, parameter, value)`` rows.

    At most ``len(outputs) * (len(inputs) + 1)`` rows are read: the filter on
    known names bounds the collect by the label sets. Every parameter must
    be present exactly once.
    """
    known = params.where(
        F.col("emoji").isin(list(outputs)) & F.col("parameter").isin(list(inputs) + [BIAS_ROW])
    ).select("emoji", "parameter", "value").distinct()
    got: dict[tuple[str, str], float] = {}
    for e, p, v in known.collect():
        if (e, p) in got:
            raise ValueError(f"conflicting values for head parameter ({e}, {p})")
        got[(e, p)] = v
    need = [(e, p) for e in outputs for p in list(inputs) + [BIAS_ROW]]
    absent = [k for k in need if got.get(k) is None]
    if absent:
        raise ValueError(f"head parameters missing: {absent[:5]}{'...' if len(absent) > 5 else ''}")
    w = tuple(tuple(float(got[(e, i)]) for e in outputs) for i in inputs)
    b = tuple(float(got[(e, BIAS_ROW)]) for e in outputs)
    return DenseHead(tuple(inputs), tuple(outputs), w, b)


def head_from_sheet(sheet: DataFrame) -> DenseHead:
    """The head a weight sheet describes; a NULL cell weighs 0 when scoring."""
    return head_from_parameters(weight_sheet_parameters(sheet, null_as_zero=True))


def best_output(values: Column, names: Sequence[str]) -> Column:
    """``struct(best, value)``: the largest value, ties to the earliest name."""
    cands = F.array(
        *[
            F.struct(F.element_at(values, j + 1).alias("v"), F.lit(-j).alias("o"), F.lit(n).alias("name"))
            for j, n in enumerate(names)
        ]
    )
    m = F.array_max(cands)
    return F.struct(m["name"].alias("best"), m["v"].alias("value"))


def _pick(values: Sequence[Sequence[float]] | Sequence[float], idx: Column) -> Column:
    """Element ``idx`` (0-based) of a small literal array (or array of arrays)."""
    def lit_of(v):
        if isinstance(v, (list, tuple)):
            return F.array(*[F.lit(float(u)) for u in v])
        return F.lit(float(v))
    return F.element_at(F.array(*[lit_of(v) for v in values]), idx + 1)


def head_rows_logit(x: Column, w: Column, b: Column) -> Column:
    """``x . w + b`` for two equally long ``array<double>`` columns."""
    return F.aggregate(F.zip_with(x, w, lambda a, c: a * c), F.lit(0.0), lambda acc, v: acc + v) + b


@dataclass
class HeadRun:
    """Result of :func:`train_head`: the head and its periodic loss log."""

    head: DenseHead
    history: list[tuple[str, int, float | None, float | None]]


def train_head(
    rows: DataFrame,
    splits: DataFrame,
    inputs: Sequence[str] = SCORED_EMOTIONS,
    outputs: Sequence[str] = EMOJI,
    epochs: int = 3,
    lr_weights: float = 1e-5,
    lr_bias: float = 1e-6,
    log_every: int | None = None,
    key: str = "doc_id",
) -> HeadRun:
    """Full-batch training of one logistic output per emoji, from zero.

    ``rows`` is ``(key, x array<double>)`` with inputs in ``inputs`` order;
    ``splits`` is ``(emoji, key, y, split)``. Per epoch and emoji on its
    training rows: ``p = sigmoid(x . w + b)`` (unclipped),
    ``e = (p - y) / (p (1 - p))``, ``w -= lr_weights * sum(x e) / n_train``,
    ``b -= lr_bias * mean(e)``.

    The parameters are 290 numbers, fixed by the label sets: they travel to
    the tasks as literals, and each epoch is one distributed aggregate whose
    result is one row of sums per emoji. With ``log_every``, the mean
    unclipped loss of both splits is logged after the update at epochs 0,
    ``log_every``, ...; a saturated probability fails the job.
    """
    from emocascade.functions.math import exact_bce
    from emocascade.sources.storage import cut_lineage

    n_in, n_out = len(inputs), len(outputs)
    names = F.array(*[F.lit(o) for o in outputs])
    data = splits.join(rows.select(key, "x"), key).select(
        (F.array_position(names, F.col("emoji")) - 1).cast("int").alias("j"), key, "x", "y", "split"
    )
    data = cut_lineage(data.where(F.col("j") >= 0))
    train = data.where(F.col("split") == "train")
    w = [[0.0] * n_in for _ in range(n_out)]
    b = [0.0] * n_out
    history: list[tuple[str, int, float | None, float | None]] = []

    def probability(frame: DataFrame) -> Column:
        z = head_rows_logit(F.col("x"), _pick(w, F.col("j")), _pick(b, F.col("j")))
        return sigmoid(z, clip=None)

    for epoch in range(epochs):
        with_p = train.withColumn("p", probability(train))
        with_e = with_p.withColumn("e", (F.col("p") - F.col("y")) / (F.col("p") * (F.lit(1.0) - F.col("p"))))
        sums = with_e.groupBy("j").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("e").alias("se"),
            *[F.sum(F.element_at("x", i + 1) * F.col("e")).alias(f"sx{i}") for i in range(n_in)],
        ).collect()
        for r in sums:
            j, n = r["j"], r["n"]
            w[j] = [w[j][i] - lr_weights * r[f"sx{i}"] / n for i in range(n_in)]
            b[j] = b[j] - lr_bias * r["se"] / n
        if log_every and epoch % log_every == 0:
            scored = data.withColumn("p", probability(data))
            losses = scored.groupBy("j", "split").agg(
                F.avg(exact_bce(F.col("p"), F.col("y").cast("double"), "stage-2 loss")).alias("bce")
            ).collect()
            got = {(r["j"], r["split"]): r["bce"] for r in losses}
            for j, o in enumerate(outputs):
                history.append((o, epoch, got.get((j, "train")), got.get((j, "validation"))))
    weights = tuple(tuple(w[j][i] for j in range(n_out)) for i in range(n_in))
    return HeadRun(DenseHead(tuple(inputs), tuple(outputs), weights, tuple(b)), history)
