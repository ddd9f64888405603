"""Numeric column expressions shared by training and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Logits are clipped to this magnitude before the stage-1 sigmoid, so exp()
# never overflows.
LOGIT_CLIP = 709.0

# Probabilities are clipped to [EPS, 1 - EPS] in the stage-1 loss, and EPS
# keeps the stage-1 error term finite.
EPS = 1e-7


def sigmoid(z: Column, clip: float | None = LOGIT_CLIP) -> Column:
    """Logistic function; with ``clip`` the logit is first limited to +-clip.

    Unclipped, a very negative logit gives exactly 0.0 (exp overflows to
    infinity), as IEEE arithmetic does.
    """
    if clip is not None:
        z = F.least(F.greatest(z, F.lit(-clip)), F.lit(clip))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def clip01(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def rescale(p: Column) -> Column:
    """Emotion score: ``clip(4p - 2, 0, 1)``; 0 up to p = 0.5, 1 from 0.75."""
    return clip01(F.lit(4.0) * p - F.lit(2.0))


def rounded_rescale(p: Column, decimals: int) -> Column:
    """``4p - 2`` rounded half-even to ``decimals`` places, then clipped."""
    return clip01(F.bround(F.lit(4.0) * p - F.lit(2.0), decimals))


def weighted_bce(p: Column, y: Column, pos_weight: float = 1.0, eps: float = EPS) -> Column:
    """Per-row class-weighted binary cross-entropy with clipped probability."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return -(F.lit(pos_weight) * y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def exact_bce(p: Column, y: Column, what: str = "loss") -> Column:
    """Unclipped cross-entropy; fails the job where it would not be finite.

    At p = 0 or p = 1 the loss is infinite or undefined (0 * ln 0), so the
    row raises an error instead of producing a silent NULL or NaN.
    """
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return F.when((p > 0.0) & (p < 1.0), loss).otherwise(
        F.raise_error(F.lit(f"{what} is not finite: a probability saturated at 0 or 1"))
    )


def probability_error(p: Column, y: Column, eps: float = EPS, pos_weight: float = 1.0) -> Column:
    """Stage-1 error term ``c (p - y) / (p (1 - p) + eps)``, c = pos_weight for positives."""
    c = F.when(y == 1, F.lit(pos_weight)).otherwise(F.lit(1.0))
    return c * (p - y) / (p * (F.lit(1.0) - p) + F.lit(eps))


def logit_error(p: Column, y: Column, eps: float = EPS, pos_weight: float = 1.0) -> Column:
    """Error term ``c (p - y)``: the derivative of the loss with respect to the logit."""
    return F.when(y == 1, F.lit(pos_weight)).otherwise(F.lit(1.0)) * (p - y)


def percent(p: Column) -> Column:
    """Percent at 4 decimals of a probability first rounded to 15 decimals."""
    return F.bround(F.lit(100.0) * F.bround(p, 15), 4)
