"""Order-dependent operators that scale past one task per group.

A window ``partitionBy(label).orderBy(doc_id)`` sends all of a label's rows
to one task, and the most common label can hold most of the table. A prefix or
suffix of a group only needs the key at which it ends, though, and counts per
ever smaller slot of the key range find that without ordering the group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emocascade.sources.storage import cut_lineage

# Most slots that the key range is cut into when a row is looked up by its position.
KEY_SLOTS = 1 << 16


def keys_at(rows: DataFrame, by: Sequence[str], key: str, positions: DataFrame, few_groups: bool = False) -> DataFrame:
    """``(by..., at, key)``: the ``key`` of row number ``at`` of each group, in ascending order.

    ``positions`` is ``(by..., at)`` with 1-based row numbers; those past the end of
    a group give no row. Keys are integers and may repeat. Rows are counted per group
    and slot of the key range, then per smaller slot within those that hold a wanted
    position, until a slot is one key. Tasks only count, so it does not matter how the keys
    lie: one far-off key costs another pass, not a crowded slot. ``few_groups`` says
    that the groups are a bounded set of labels: their slots are then broadcast, and each
    pass is checkpointed, so that filters by the result do not repeat the search. All
    passes have about the same number of slots, the fewest that do without another pass.
    """
    lo, hi = rows.agg(F.min(key), F.max(key)).first()
    lo, width = lo or 0, (hi or 0) - (lo or 0) + 1
    passes = next(n for n in count(1) if KEY_SLOTS**n >= width)
    slots_each = min(KEY_SLOTS, math.ceil(width ** (1 / passes)) + 1)
    side = F.broadcast if few_groups else (lambda df: df)
    before = F.sum("_n").over(Window.partitionBy(*by).orderBy("_from")) - F.col("_n")
    found = None
    while width > 1 or found is None:
        size, width = width, -(-width // slots_each)
        if found is None:
            slot = F.expr(f"{lo}L + (`{key}` - {lo}L) div {width}L * {width}L").alias("_from")
            slots = rows.groupBy(*by, slot).agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", before)
            slots = slots.join(side(positions), list(by))
        else:
            near = rows.join(side(found), list(by)).where(f"`{key}` BETWEEN _from AND _from + {size - 1}L")
            slot = F.expr(f"_from + (`{key}` - _from) div {width}L * {width}L").alias("_slot")
            slots = near.groupBy(*by, "at", "_before", slot).agg(F.count(F.lit(1)).alias("_n"))
            inside = F.sum("_n").over(Window.partitionBy(*by, "at").orderBy("_slot")) - F.col("_n")
            slots = slots.withColumn("_before", F.col("_before") + inside).withColumnRenamed("_slot", "_from")
        found = slots.where("_before < at AND at <= _before + _n").select(*by, "at", "_from", "_before")
        found = cut_lineage(found) if few_groups else found
    return found.select(*by, "at", F.col("_from").alias(key))


def dense_index(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """Numbers the distinct values of ``col`` 0, 1, 2, ... in ascending order.

    Values are range-partitioned and sorted within partitions, so each
    partition holds one contiguous run of the order. The sorted partitions
    are checkpointed (range bounds come from sampling and must not change
    on recomputation), then a row's id is its partition's offset plus its
    position inside the partition. Only one count per partition reaches the
    driver-free offset table.
    """
    ranged = (
        df.select(col)
        .distinct()
        .repartitionByRange(col)
        .sortWithinPartitions(col)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    part = F.shiftright(F.col("_mid"), 33)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    wp = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(wp), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select(col, (F.col("_off") + local).cast("long").alias(id_col))
    )
