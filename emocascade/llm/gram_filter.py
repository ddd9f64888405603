"""A fixed-size filter that finds the word n-grams of a corpus worth joining.

Joining all n-grams of a corpus to a short list would send every word through the
join. The list's hashes are first entered in a bit table of ``2**FILTER_BITS`` bits,
8 MB for lists of any length. Tasks test all their n-grams against it and hand on
those that hit. The join that follows is exact, so false hits only cost time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def filter_table(hashes: DataFrame) -> np.ndarray:
    """The packed bits of all values in ``hash``, a column of 64-bit integers."""
    byte = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = (
        hashes.select(F.shiftright(byte, 3).alias("at"), F.expr("1 << int(hash & 7)").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return table


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks the hashes that may be in the table."""
    low = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (table[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
