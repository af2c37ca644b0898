"""Identify languages with a bidirectional gated recurrent network over bytes.

Two small recurrent layers read each text's UTF-8 bytes, one forwards and one
backwards, and together give every position a probability per language; a document's
probabilities are the mean over its positions. Long texts are read in windows side by
side, so all positions count and memory stays bounded. The network is trained in numpy
by backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsegraph.llm.words import blocks, utf8
from sparsegraph.sources.tables import read_table

#: Bytes that the network reads at a stretch when it labels texts.
WINDOW = 128
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Weights of both directions: ``table`` holds each byte's share of the three gates with
    their bias, ``recur`` the state's share, ``out`` turns states into language scores."""

    languages: list[str]
    table: list[np.ndarray]  # per direction, 256 x 3 hidden
    recur: list[np.ndarray]  # per direction, hidden x 3 hidden
    out: list[np.ndarray]  # per direction, hidden x languages
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], hidden: int, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(
            languages, [draw(256, 3 * hidden, scale=0.3) for _ in range(2)], [draw(hidden, 3 * hidden, scale=hidden**-0.5) for _ in range(2)],
            [draw(hidden, len(languages), scale=0.3) for _ in range(2)], np.zeros(len(languages), np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [*self.table, *self.recur, *self.out, self.bias]

    def _read(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each place in the windows, from the last to the first: the texts and bytes that
        are there, and their language probabilities (languages x bytes)."""
        counts = -(-np.diff(bounds) // WINDOW)
        text = np.repeat(np.arange(len(counts)), counts)
        starts = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
        sizes = np.minimum(bounds[text + 1] - starts, WINDOW)
        order = np.argsort(-sizes, kind="stable")
        text, starts, sizes = text[order], starts[order], sizes[order]
        lanes = np.searchsorted(-sizes, -np.arange(WINDOW), "left").tolist()  # windows with more than t bytes
        hidden = self.recur[0].shape[0]
        z, r, c = slice(0, hidden), slice(hidden, 2 * hidden), slice(2 * hidden, None)
        # Half the argument of both gates: a logistic function is a shifted tanh of half of it.
        half = np.r_[np.full(2 * hidden, 0.5), np.ones(hidden)].astype(np.float32)
        forward = np.empty((WINDOW, len(self.languages), len(starts)), np.float32)
        for way in range(2):
            table, recur = np.ascontiguousarray((self.table[way] * half).T), np.ascontiguousarray((self.recur[way] * half).T)
            out = np.ascontiguousarray(self.out[way].T)
            states = np.zeros((hidden, len(starts)), np.float32)
            for t in range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1):
                n = lanes[t]
                if not n:
                    continue
                state = states[:, :n]
                x, h = table.take(data[starts[:n] + t].astype(np.intp), axis=1, mode="clip"), recur @ state
                gates, new = x[: 2 * hidden], x[c]
                gates += h[: 2 * hidden]
                np.tanh(gates, out=gates)
                gates *= 0.5
                gates += 0.5
                h[c] *= x[r]
                new += h[c]
                np.tanh(new, out=new)
                new -= state
                new *= x[z]
                state += new
                if way == 0:
                    forward[t, :, :n] = out @ state
                    continue
                p = out @ state
                p += forward[t, :, :n]
                p += self.bias[:, None]
                p -= p.max(axis=0)
                np.exp(p, out=p)
                p /= p.sum(axis=0)
                yield text[:n], starts[:n] + t, p

    def position_scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Language probabilities at every byte of the texts that ``utf8`` returned."""
        scores = np.empty((len(data), len(self.languages)), np.float32)
        for _, at, p in self._read(data, bounds):
            scores[at] = p.T
        return scores

    def text_scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean language probabilities of each text; equal ones for an empty text."""
        sizes, lanes = np.diff(bounds), np.zeros((len(self.languages), 0))
        text = np.zeros(0, np.int64)
        for text, _, p in self._read(data, bounds):  # every window has a first byte, so the last texts are all
            if lanes.shape[1] < p.shape[1]:
                lanes = np.c_[lanes, np.zeros((len(p), p.shape[1] - lanes.shape[1]))]
            lanes += p
        sums = [np.bincount(text, row, len(sizes)) for row in lanes]
        pooled = np.stack(sums, axis=1) / np.maximum(sizes, 1)[:, None]
        pooled[sizes == 0] = 1 / len(self.languages)
        return pooled

    def gradients(self, data: np.ndarray, target: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Loss per position and its gradients for windows of equal length (time x windows)."""
        steps, n = data.shape
        hidden = self.recur[0].shape[0]
        zr = slice(0, 2 * hidden)
        c = slice(2 * hidden, 3 * hidden)
        kept, states = [], []
        for way in range(2):
            seen = data if way == 0 else data[::-1]
            h, tape, all_h = np.zeros((n, hidden), np.float32), [], np.empty((steps, n, hidden), np.float32)
            for t in range(steps):
                x, u = self.table[way][seen[t]], h @ self.recur[way]
                gates = 1 / (1 + np.exp(-(x[:, zr] + u[:, zr])))
                new = np.tanh(x[:, c] + gates[:, hidden:] * u[:, c])
                tape.append((h, gates[:, :hidden], gates[:, hidden:], u[:, c], new))
                h = h + gates[:, :hidden] * (new - h)
                all_h[t] = h
            kept.append(tape)
            states.append(all_h if way == 0 else all_h[::-1])
        logits = states[0] @ self.out[0] + states[1] @ self.out[1] + self.bias
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        p /= p.sum(axis=2, keepdims=True)
        lanes = np.arange(n)
        loss = -np.log(p[:, lanes, target] + 1e-9).mean()
        p[:, lanes, target] -= 1
        p /= steps * n
        d_table, d_recur = [np.zeros_like(w) for w in self.table], [np.zeros_like(w) for w in self.recur]
        d_out = [np.einsum("tnh,tnk->hk", s, p) for s in states]
        for way in range(2):
            d_states = p @ self.out[way].T
            seen, d_states = (data, d_states) if way == 0 else (data[::-1], d_states[::-1])
            back = np.zeros((n, hidden), np.float32)
            d_x = np.empty((steps, n, 3 * hidden), np.float32)
            for t in range(steps - 1, -1, -1):
                h, z, r, u, new = kept[way][t]
                back = back + d_states[t]
                d_new = back * z * (1 - new**2)
                d_z, d_r = back * (new - h) * z * (1 - z), d_new * u * r * (1 - r)
                d_x[t] = np.c_[d_z, d_r, d_new]
                d_u = np.c_[d_z, d_r, d_new * r]
                d_recur[way] += h.T @ d_u
                back = back * (1 - z) + d_u @ self.recur[way].T
            np.add.at(d_table[way], seen.ravel(), d_x.reshape(-1, 3 * hidden))
        return float(loss), [*d_table, *d_recur, *d_out, p.sum(axis=(0, 1))]


def train(texts: list[bytes], labels: list[str], hidden: int = 12, steps: int = 300, batch: int = 128, window: int = 48, seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled texts on random windows of them, with the Adam rule.

    Languages take turns, however many texts each has. Texts shorter than a window repeat.
    """
    languages = sorted(set(labels))
    network, rng = ByteNetwork.new(languages, hidden, seed), np.random.default_rng(seed)
    of = {name: [np.frombuffer(t * (window // len(t) + 1), np.uint8) for t, label in zip(texts, labels) if label == name and t] for name in languages}
    of = {name: found or [np.zeros(window, np.uint8)] for name, found in of.items()}
    mean, square = [np.zeros_like(w) for w in network.weights()], [np.zeros_like(w) for w in network.weights()]
    for step in range(1, steps + 1):
        target = (np.arange(batch) + step) % len(languages)
        picked = [of[languages[k]][rng.integers(len(of[languages[k]]))] for k in target]
        first = [rng.integers(len(t) - window + 1) for t in picked]
        data = np.stack([t[a : a + window] for t, a in zip(picked, first)], axis=1)
        _, gradients = network.gradients(data, target)
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, m, v in zip(network.weights(), gradients, mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def labelled_sample(docs: DataFrame, most: int = 200, longest: int = 2_000) -> tuple[list[bytes], list[str]]:
    """About ``most`` texts of each language, chosen by hash, cut to a stretch of ``longest`` characters
    at a place that is chosen by hash too, so all parts of long texts are learned from.

    This bounds what training reads; it doesn't bound what is labelled afterwards.
    """
    known = docs.where("lang is not null and text is not null and length(text) > 0")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, most / n)])
    chosen = (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000) < share[F.col("lang")]
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - longest, F.lit(0)) + 1).cast("int") + 1
    rows = known.where(chosen).select(F.substring("text", start, F.lit(longest)).alias("text"), "lang").limit(2 * most * len(counts)).collect()
    return [r["text"].encode() for r in rows], [r["lang"] for r in rows]


def identify(docs: DataFrame, network: ByteNetwork | None, text: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """``keep`` columns (default ``doc_id``) with ``lang_pred`` and ``score``, its probability.

    A text that is null or has no letter gets ``und`` with score 0, as does every text when
    nothing was there to learn from. Repeated rows are labelled alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang: string, score: double>")
    def label(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for b in blocks(pa.record_batch([column], ["text"]), most=400_000):
            if shared.value is not None:
                pooled = shared.value.text_scores(*utf8(b.column(0)))
                names += [shared.value.languages[k] for k in pooled.argmax(axis=1)]
                scores += pooled.max(axis=1).tolist()
            else:
                names, scores = names + [UNKNOWN] * b.num_rows, scores + [0.0] * b.num_rows
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.minimum(scores, 1.0), pa.float64())], ["lang", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.select(*(keep or [F.col("doc_id")]), lettered.alias("lettered"), label(F.coalesce(F.col(text), F.lit(""))).alias("found"))
    return found.select(
        *[c for c in found.columns if c not in ("lettered", "found")],
        F.when(F.col("lettered"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    texts, labels = labelled_sample(docs.where(~held_out))
    found = identify(docs, train(texts, labels) if texts else None, keep=[F.col("doc_id"), held_out.alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score")
