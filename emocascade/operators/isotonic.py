"""Isotonic regression: the best non-decreasing step function through 0/1 outcomes.

Pooling adjacent violators merges neighbouring values while the later ones do not
have a higher share of positives. Pooling parts first and then their steps gives the
same steps as pooling everything at once, so each task pools its own range of values,
and only the few steps that are left meet in one task per group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Step = tuple[float, float, int, int]


def pooled(steps: Iterable[Step]) -> list[Step]:
    """Merges ``(from, to, n, n_pos)`` steps, in rising order, until the share of positives rises strictly."""
    out: list[Step] = []
    for step in steps:
        # Shares are compared as whole numbers, so equal ones are always found equal.
        while out and out[-1][3] * step[2] >= step[3] * out[-1][2]:
            low, _, n, n_pos = out.pop()
            step = (low, step[1], n + step[2], n_pos + step[3])
        out.append(step)
    return out


_NAMES = ["label", "from_p", "to_p", "n_rows", "n_pos"]
_STEPS = "label string, from_p double, to_p double, n_rows long, n_pos long"


def _table(steps: list[tuple[str, Step]]) -> pa.RecordBatch:
    columns = list(zip(*((label, *step) for label, step in steps))) or [()] * 5
    types = (pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=_NAMES)


def _pool_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pools each label's steps of one sorted partition; only steps are held, not rows."""
    label, steps = None, []
    for batch in batches:
        for name, *step in zip(*(column.to_pylist() for column in batch.columns)):
            if name != label:
                yield _table([(label, s) for s in steps])
                label, steps = name, []
            steps.append(tuple(step))
        steps = pooled(steps)
    yield _table([(label, s) for s in steps])


def _pool_label(table: pa.Table) -> pa.Table:
    table = table.sort_by("from_p")
    label = table.column("label")[0].as_py()
    steps = pooled(zip(*(column.to_pylist() for column in table.columns[1:])))
    return pa.Table.from_batches([_table([(label, s) for s in steps])])


def isotonic_steps(outcomes: DataFrame) -> DataFrame:
    """``(label, step, from_p, to_p, n_rows, n_pos, share)`` from ``outcomes`` (``label, p, y``).

    Per label, the non-decreasing function of ``p`` with the least squared error to
    ``y`` (0 or 1). A step holds all values of ``p`` with the same function value, which is
    ``share``, the step's share of positives. Steps count from 1.
    """
    counts = outcomes.groupBy("label", "p").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("y").cast("long").alias("n_pos"))
    ranged = counts.repartitionByRange("label", "p").sortWithinPartitions("label", "p")
    parts = ranged.select("label", F.col("p").alias("from_p"), F.col("p").alias("to_p"), "n_rows", "n_pos")
    steps = parts.mapInArrow(_pool_sorted, _STEPS).groupBy("label").applyInArrow(_pool_label, _STEPS)
    listed = steps.groupBy("label").agg(F.array_sort(F.collect_list(F.struct(*_NAMES[1:]))).alias("s"))
    return listed.select("label", F.posexplode("s").alias("step", "s")).select(
        "label", (F.col("step") + 1).alias("step"), "s.*", (F.col("s.n_pos") / F.col("s.n_rows")).alias("share")
    )
