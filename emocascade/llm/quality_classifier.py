"""Scores document quality with random-indexing word vectors and a small network.

Every token has a fixed sparse random index vector. A word's vector is the sum of
the index vectors next to it, over the whole corpus; Spark adds up the tasks'
tables. Words share ``BUCKETS`` rows by hash, so the table has a fixed size
(``BUCKETS * DIMENSIONS`` numbers) and can be broadcast however large the corpus
is. A document is the mean and the spread of its word vectors. A two-layer network
maps that to a probability, whose temperature is fitted on labelled rows that the
weights did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.llm.text_arrays import LETTER_WORD, SPACED_WORD, TextSlice, find_words, text_slices, word_hashes
from emocascade.sources.tables import read_table

BUCKETS = 1 << 14
DIMENSIONS = 32
INDEX_ENTRIES = 3
#: Labelled documents that the network is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
HIDDEN = 32
KEEP_SCORE = 0.3

#: Tokens are runs of letters and digits, or runs of other visible characters.
_TOKEN = SPACED_WORD.astype(np.uint8) + LETTER_WORD


def _tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(part, _TOKEN)
    return word_hashes(part, words), words.bounds


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The table of word vectors of a corpus, scaled to length 1, one row per bucket."""
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, bounds = _tokens(part)
                if len(hashes) < 2:
                    continue
                row = (hashes % np.uint64(BUCKETS)).astype(np.int64) * DIMENSIONS
                together = np.ones(len(hashes) - 1)
                cuts = bounds[1:-1]
                together[cuts[(cuts > 0) & (cuts < len(hashes))] - 1] = 0
                for i in range(INDEX_ENTRIES):
                    bits = (hashes >> np.uint64(16 + 8 * i)).astype(np.int64)
                    entry, sign = bits % DIMENSIONS, 1.0 - 2.0 * (bits // DIMENSIONS % 2)
                    table += np.bincount(row[:-1] + entry[1:], sign[1:] * together, len(table))
                    table += np.bincount(row[1:] + entry[:-1], sign[:-1] * together, len(table))
        rows = table.reshape(BUCKETS, DIMENSIONS).astype(np.int64)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), *(pa.array(rows[used, i]) for i in range(DIMENSIONS))],
            names=["bucket", *names],
        )

    sums = texts.select("text").mapInArrow(count, ", ".join(["bucket int", *(f"{n} long" for n in names)]))
    found = sums.groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    table = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    table[found["bucket"]] = found[names]
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pool_texts(text: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean and spread of each text's word vectors; zeros for a text without words."""
    rows = np.zeros((len(text), 2 * DIMENSIONS), np.float32)
    for part in text_slices(text):
        hashes, bounds = _tokens(part)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            own = vectors[(hashes % np.uint64(BUCKETS)).astype(np.int64)]
            n = np.diff(bounds)[full, None]
            mean = np.add.reduceat(own, bounds[full]) / n
            spread = np.sqrt(np.maximum(np.add.reduceat(own * own, bounds[full]) / n - mean * mean, 0))
            rows[part.lo + full] = np.concatenate((mean, spread), axis=1)
    return rows


class Network(NamedTuple):
    """Two layers; the logit is divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.centre) / self.scale @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 3e-3) -> Network:
    """Fits the layers on four fifths of the rows by Adam, and the temperature on the rest.

    Without rows of both labels the probability is the (smoothed) share of label 1.
    """
    random = np.random.default_rng(0)
    n_in = x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    flat = Network(np.zeros(n_in), np.ones(n_in), np.zeros((n_in, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)), 1.0)
    learn = np.arange(len(y)) % 5 != 0
    if len(np.unique(y[learn])) < 2:
        return flat
    centre, scale = x[learn].mean(axis=0), x[learn].std(axis=0) + 1e-3
    weights = [random.normal(0, (2 / n_in) ** 0.5, (n_in, HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.2, HIDDEN), np.array(flat.b2)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    xs, ys, step = (x[learn] - centre) / scale, y[learn], 0
    for _ in range(epochs):
        order = random.permutation(len(ys))
        for lo in range(0, len(ys), batch):
            xb, yb = xs[order[lo : lo + batch]], ys[order[lo : lo + batch]]
            hidden = np.maximum(xb @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - yb) / len(yb)
            back = np.outer(error, weights[2]) * (hidden > 0)
            step += 1
            for i, g in enumerate((xb.T @ back, back.sum(axis=0), hidden.T @ error, error.sum())):
                g = g + 1e-4 * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(centre, scale, weights[0], weights[1], weights[2], float(weights[3]), 1.0)
    logits = network.logits(x[~learn])
    return network._replace(temperature=min(np.geomspace(0.5, 8, 41), key=lambda t: log_loss(logits / t, y[~learn])))


class QualityModel(NamedTuple):
    vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """``docs`` with ``score``, 0 to 1, higher where label 1 is likelier.

        NULL and empty texts get the score of a text without words; repeated rows get
        equal scores. An earlier column of that ``name`` is replaced.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score(text: pa.Array) -> pa.Array:
            return pa.array(model.value.network.probabilities(pool_texts(text, model.value.vectors)))

        return docs.withColumn(name, score("text"))


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents whose labels are never learned: the CRC-32 of the id, as text, divides by 5. NULL ids too."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learns word vectors from all of ``docs`` and the network from ``labels`` (``doc_id, quality``).

    Labels of held-out documents are left out before anything is learned. Of the
    rest, ``training_rows`` are used at most. Repeated labels of an id are averaged,
    NULL labels left out.
    """
    vectors = word_vectors(docs)
    known = labels.where(F.col("quality").isNotNull() & ~is_held_out()).groupBy("doc_id").agg(F.avg("quality").alias("y"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)

    @F.arrow_udf("array<float>")
    def features(text: pa.Array) -> pa.Array:
        rows = pool_texts(text, vectors)
        return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel()))

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = labelled.select("doc_id", "y", features("text").alias("x")).toPandas()
    rows = rows.assign(first=[x[0] for x in rows["x"]]).sort_values(["doc_id", "first"], ignore_index=True)
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, 2 * DIMENSIONS))
    return QualityModel(vectors, fit_network(x.astype(float), rows["y"].to_numpy(float)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = fit_quality(docs, read_table(spark, tables_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
