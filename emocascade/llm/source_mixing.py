"""Mixes sources to target weights with the cube method.

Each source gets a target number of words. A document is then taken once or twice,
or a fraction of times: the whole part for certain, the fraction by balanced random
sampling. The cube method moves these fractions, a few documents at a time, within
the null space of the balance equations, so the sums of words and of documents stay
exactly as planned, until each fraction has become 0 or 1. Every block of documents
leaves two fractions at most. What the blocks leave is gathered in blocks again,
and so on, until one last block per source holds a landing problem of at most two
documents, which is settled by nearness to the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emocascade.llm.storage import free_name, stored
from emocascade.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
#: Documents that one task balances at a time, on average.
BLOCK_ROWS = 20_000

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict, weights: tuple[float, ...], total_share: float, most: float) -> dict:
    """Words to take from each source.

    Sources in code point order, None last, get ``weights`` in turn. Together they
    share ``total_share`` times all words. No target exceeds ``most`` times its source;
    what is over goes to the other sources by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = total_share * sum(sizes.values()), set(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in order if s in open_sources)
        full = [s for s in order if s in open_sources and unit * weight[s] > most * sizes[s]]
        for s in full or [s for s in order if s in open_sources]:
            targets[s] = most * sizes[s] if full else unit * weight[s]
            left -= targets[s]
            open_sources.discard(s)
    return targets


def balance(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Moves ``chance`` to 0 or 1 for all rows but two, and keeps its sum and its sum by ``size``."""
    chance = chance.astype(float).copy()
    draws = random.random(len(chance) + 3).tolist()
    active: list[int] = []
    for i, p in enumerate(chance.tolist()):
        if not 0 < p < 1:
            continue
        active.append(i)
        while len(active) == 3:
            a, b, c = active
            # The one direction that changes neither the count nor the words.
            u = (float(size[b] - size[c]), float(size[c] - size[a]), float(size[a] - size[b]))
            if not any(u):
                u = (1.0, -1.0, 0.0)
            now = (chance[a], chance[b], chance[c])
            up = min((1 - p) / v if v > 0 else -p / v for p, v in zip(now, u) if v)
            down = min(p / v if v > 0 else (p - 1) / v for p, v in zip(now, u) if v)
            step = up if draws[i] * (up + down) < down else -down
            draws[i] = draws[i] * 7919 % 1
            for k, p, v in zip(active, now, u):
                p += step * v
                chance[k] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
            active = [k for k in active if 0 < chance[k] < 1]
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Rounds the last open rows so that the words come nearest to what they should be."""
    chance, rows = chance.copy(), np.flatnonzero((chance > 0) & (chance < 1))
    aim = float(chance[rows] @ size[rows])
    choices = [np.array([n >> k & 1 for k in range(len(rows))], float) for n in range(1 << len(rows))]
    chance[rows] = min(choices, key=lambda c: abs(float(c @ size[rows]) - aim))
    return chance


def _flight(rows: DataFrame, last: bool, level: int) -> DataFrame:
    """Balances each ``(source, block)`` of ``row, text_key, source, size, chance, block``."""

    def one(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text_key", "ascending"), ("row", "ascending")])
        chance, size = table["chance"].to_numpy(), table["size"].to_numpy()
        chance = balance(chance, size, np.random.default_rng([level, len(chance), int(size.sum())]))
        chance = land(chance, size) if last else chance
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))

    return rows.groupBy("source", "block").applyInArrow(one, rows.schema)


def draw_balanced(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(row, taken)``: 1 with the probability in ``chance``, else 0, balanced within each source.

    ``rows`` has ``row`` (unique), ``text_key``, ``source``, ``size`` and ``chance``. The
    draw follows the order of ``text_key``, not of the rows, so reruns agree.
    """
    done, level = None, 0
    while True:
        largest = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-largest // block_rows)
        block = F.pmod(F.xxhash64("text_key", F.lit(level)), F.lit(max(blocks, 1)))
        moved = stored(_flight(rows.withColumn("block", block), blocks <= 1, level))
        settled = moved.where("chance in (0, 1)").select("row", F.col("chance").cast("int").alias("taken"))
        done = settled if done is None else done.union(settled)
        if blocks <= 1:
            return done
        rows, level = moved.where("chance not in (0, 1)").drop("block"), level + 1


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: float = MOST_COPIES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(doc_id, text_key, size, source_size, target, copies)`` for every row of ``docs``.

    ``copies`` says how often the mix takes the document: ``most_copies`` at most. Sizes
    are words; NULL and empty texts have none. A NULL source is a source of its own.
    Repeated rows are drawn each for itself. The list of sources, not of documents,
    is held by the driver. ``text_key`` is a hash of the id and the text.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    own = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "source", size.alias("size"))
    measured = stored(own)
    sizes = {r.source: r.size for r in measured.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, total_share, most_copies)
    rates = spark.createDataFrame(
        [(s, sizes[s], float(targets[s]), targets[s] / sizes[s] if sizes[s] else 0.0) for s in sizes],
        "source string, source_size long, target double, rate double",
    )
    planned = measured.withColumn("row", F.monotonically_increasing_id()).join(
        F.broadcast(rates.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))
    )
    planned = stored(planned.withColumn("chance", F.col("rate") - F.floor("rate")).drop("of"))
    drawn = draw_balanced(planned.select("row", "text_key", "source", "size", "chance"), block_rows)
    copies = (F.floor("rate") + F.col("taken")).cast("int").alias("copies")
    return planned.join(drawn, "row").select("doc_id", "text_key", "size", "source_size", "target", copies)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often it takes each.

    Repeated rows share what was drawn for them as evenly as whole copies allow. An
    earlier ``copies`` column is replaced. Texts without words take no room in the mix,
    and are drawn like others.
    """
    docs = docs.drop("copies")
    key = free_name(docs)
    drawn, rows, place = (f"{key}_{name}" for name in ("drawn", "rows", "place"))
    mixed = mix_sources(docs).groupBy(F.col("text_key").alias(key))
    mixed = mixed.agg(F.sum("copies").alias(drawn), F.count(F.lit(1)).alias(rows)).where(F.col(drawn) > 0)
    taken = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(mixed, key)
    taken = taken.withColumn(place, F.row_number().over(Window.partitionBy(key).orderBy(key)))
    share = F.expr(f"int(`{drawn}` div `{rows}` + if(`{place}` <= `{drawn}` % `{rows}`, 1, 0))")
    return taken.withColumn("copies", share).where("copies > 0").select(*docs.columns, "copies")
