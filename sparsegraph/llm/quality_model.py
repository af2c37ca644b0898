"""Score the quality of texts with random-indexing word vectors and a small network.

Every word has a sparse random index vector, fixed by its hash. A word's own vector is the
sum of the index vectors of its neighbours over all texts, so words used alike get
alike vectors; no label is needed. A text is described by the mean and the spread
of its words' vectors. A two-layer network learns from labelled texts to tell good from
bad, and a temperature fitted on texts set apart makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsegraph.llm.sums import BLOCKS, add_blocks, block_rows, gathered
from sparsegraph.llm.words import TOKEN_KINDS, Words, blocks, utf8, words
from sparsegraph.session import cut_lineage
from sparsegraph.sources.tables import read_table

#: Words share this many vectors by hash; each has this many components.
SLOT_BITS, WIDTH = 15, 32
#: Components of an index vector that are not zero.
SPARSE = 2


def _tokens(batch: pa.RecordBatch) -> Words:
    return words(*utf8(batch.column(0)), lower=False, kinds=TOKEN_KINDS)


def _slots(w: Words) -> np.ndarray:
    return (w.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def index_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index vectors of the words next to each word, summed over one task's texts."""
    size = WIDTH << SLOT_BITS
    total = np.zeros(size, np.int64)
    for batch in batches:
        for b in blocks(batch):
            w = _tokens(b)
            if len(w.hashes) < 2:
                continue
            slots, together = _slots(w), np.ones(len(w.hashes) - 1, bool)
            together[w.bounds[(w.bounds > 0) & (w.bounds < len(w.hashes))] - 1] = False
            for k in range(SPARSE):
                place = ((w.hashes >> np.uint64(8 * k)) % np.uint64(WIDTH)).astype(np.int64)
                sign = ((w.hashes >> np.uint64(30 + k)) & np.uint64(1)).astype(np.float64) * 2 - 1
                for word, near in ((slice(None, -1), slice(1, None)), (slice(1, None), slice(None, -1))):
                    at = slots[word][together] * WIDTH + place[near][together]
                    total += np.bincount(at, sign[near][together], size).astype(np.int64)
    yield from block_rows(np.clip(total, -(2**31), 2**31 - 1))


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Vectors of unit length for all slots, from every text of ``docs``."""
    sums = add_blocks(docs.select(F.col(text)).mapInArrow(index_sums, BLOCKS))
    found = gathered(sums, WIDTH << SLOT_BITS).reshape(-1, WIDTH).astype(np.float32)
    return found / np.maximum(np.sqrt(np.square(found).sum(axis=1, keepdims=True)), 1)


def pooled(w: Words, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of each text's words, and the log of their number."""
    n = len(w.bounds) - 1
    out, counts = np.zeros((n, 2 * WIDTH + 1), np.float32), np.diff(w.bounds)
    full = np.flatnonzero(counts)
    if len(full):
        rows = vectors.take(_slots(w), axis=0)
        size = counts[full, None]
        mean = np.add.reduceat(rows, w.bounds[:-1][full], axis=0) / size
        square = np.add.reduceat(np.square(rows, out=rows), w.bounds[:-1][full], axis=0) / size
        out[full] = np.c_[mean, np.sqrt(np.maximum(square - mean**2, 0)), np.log(size) / 10]
    return out


@dataclass
class Network:
    """Two layers over standardised features, with a temperature for the result."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.inner + self.inner_bias) @ self.outer + self.outer_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float((np.logaddexp(0, logits) - y * logits).mean())


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 1_500, batch: int = 256, seed: int = 3) -> Network:
    """Train on nine tenths of the rows with the Adam rule; the rest set the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    apart, rest = order[: len(x) // 10], order[len(x) // 10 :]
    net = Network(
        x[rest].mean(axis=0), x[rest].std(axis=0) + 1e-3, rng.standard_normal((x.shape[1], hidden)) * x.shape[1] ** -0.5,
        np.zeros(hidden), np.zeros(hidden), np.array(0.0),
    )
    weights = [net.inner, net.inner_bias, net.outer, net.outer_bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        at = rest[rng.integers(len(rest), size=batch)]
        seen = (x[at] - net.mean) / net.scale
        h = np.tanh(seen @ net.inner + net.inner_bias)
        error = (1 / (1 + np.exp(-(h @ net.outer + net.outer_bias))) - y[at]) / batch
        back = error[:, None] * net.outer * (1 - h**2)
        gradients = [seen.T @ back + 1e-4 * net.inner, back.sum(axis=0), h.T @ error + 1e-4 * net.outer, error.sum()]
        for w, g, m, v in zip(weights, gradients, mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    if len(apart):
        found = net.logits(x[apart])
        net.temperature = min(np.geomspace(0.3, 5, 60), key=lambda t: _loss(found / t, y[apart]))
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the probability that its label is 1.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` for the rows to learn
    from, of which about ``most`` are used, chosen by hash. Null labels are ignored. A null or
    empty text is scored as a text without words. Without any label all scores are 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))

    @F.arrow_udf("array<float>")
    def features(column: pa.Array) -> pa.Array:
        parts = [pooled(_tokens(b), vectors.value) for b in blocks(pa.record_batch([column], ["text"]))]
        rows = np.concatenate([np.zeros((0, 2 * WIDTH + 1), np.float32), *parts])
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    described = cut_lineage(docs.select("doc_id", features(F.coalesce("text", F.lit(""))).alias("x")))
    labels = labels.where("label is not null").select("doc_id", "label")
    share = most / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = described.join(chosen, "doc_id").select("doc_id", "x", "label").limit(2 * most).toPandas().sort_values("doc_id", ignore_index=True)
    net = docs.sparkSession.sparkContext.broadcast(fit(np.stack(sample["x"]).astype(float), sample["label"].to_numpy(float)) if len(sample) > 1 else None)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if net.value is None or not len(column):
            return pa.array(np.full(len(column), 0.5))
        return pa.array(net.value.probability(column.flatten().to_numpy().reshape(len(column), -1).astype(float)))

    return described.select("doc_id", score("x").alias("score"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
