"""A language model that mixes hashed-context bit predictors online.

A text is predicted bit by bit. Each byte is spelled in a code that depends on the byte
before it, so likely bytes take few bits. For every bit, two tables look up how often it
was 1 after the same last four bytes and after the same start of the word, over all
training texts. Their log odds are added with weights; a gate gives the last bytes more say
where the start of the word is new, and all weights follow the text as it is read. The
result is a probability of the whole text, in total bits or per byte.

The tables are counted in Spark over all training texts. Their size is fixed, so contexts
share places by hash. For comparison the module also scores texts as bags of words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsegraph.llm.sums import BLOCK, BLOCKS, add_blocks, block_rows, gathered, unpacked
from sparsegraph.llm.words import blocks, running_hash, utf8, words
from sparsegraph.session import cut_lineage
from sparsegraph.sources.tables import read_table

#: Places in the tables for the last bytes and for the start of the word, as powers of two.
TABLE_BITS = (20, 22)
PLACES = sum(1 << b for b in TABLE_BITS)
#: Bits after which mixing starts anew, so that parts of a long text are read side by side.
STRETCH_BITS = 1024
END = 255  # ends a text; no UTF-8 text holds this byte
PAD = 4
#: Table entries hold log odds times this.
SCALE = 12.0
TEXT_BYTES = 1_000_000
COUNT_BYTES = 300_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def framed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowered texts with end bytes between them, the places to predict (each text and its
    end), and the bounds of the texts in those places."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    framed = np.full(PAD + len(data) + n * PAD, END, np.uint8)
    text = np.repeat(np.arange(n), sizes)
    framed[np.arange(len(data)) + PAD * (text + 1)] = _LOWER[data]
    predict = np.repeat(np.arange(n), sizes + 1) * (PAD - 1) + np.arange(len(data) + n) + PAD
    return framed, predict, bounds + np.arange(n + 1)


@dataclass
class Code:
    """For each pair of bytes the bits that spell the second after the first: where they start
    in ``steps`` and how many they are. A step is a hash of the place in the code's tree,
    doubled, plus the bit."""

    start: np.ndarray
    size: np.ndarray
    steps: np.ndarray

    @classmethod
    def from_pairs(cls, counts: np.ndarray) -> Code:
        """A prefix code after each first byte, from how often pairs of bytes occur."""
        start, size, steps = np.zeros(65536, np.int64), np.zeros(65536, np.int64), []
        for first in range(256):
            paths: list[list] = [[] for _ in range(256)]
            heap = [(int(c) * 1000 + 1, b, (b,)) for b, c in enumerate(counts[first * 256 : first * 256 + 256])]
            heapq.heapify(heap)
            for node in range(255):
                (n, _, zeros), (m, _, ones) = heapq.heappop(heap), heapq.heappop(heap)
                for bit, below in ((0, zeros), (1, ones)):
                    for b in below:
                        paths[b].append((node, bit))
                heapq.heappush(heap, (n + m, 256 + node, zeros + ones))
            for b, path in enumerate(paths):
                start[first * 256 + b], size[first * 256 + b] = len(steps), len(path)
                steps += [(node * 0x9E3779B1 << 1) + bit for node, bit in reversed(path)]
        return cls(start, size, np.array(steps, np.int64))

    def spell(self, seen: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of bits of each place, and the steps of all places in a row."""
        pair = seen[at - 1].astype(np.int64) << 8 | seen[at]
        sizes = self.size.take(pair)
        index = np.repeat(self.start.take(pair) - (np.cumsum(sizes) - sizes), sizes)
        index += np.arange(len(index))
        return sizes, self.steps.take(index, mode="clip")


_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32, END])


def contexts(seen: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of what comes before each place: the last four bytes, then the word so far."""
    last = np.zeros(len(seen), np.uint32)
    for k in range(1, 5):
        last[PAD:] |= seen[PAD - k : len(seen) - k].astype(np.uint32) << np.uint32(8 * (k - 1))
    yield last[at].astype(np.int64) * 0x2545F4914F6CDD1D >> 30
    # After white space or another text, nothing of a word has been read.
    begin = np.flatnonzero(_BLANK[seen[:-1]]) + 1
    length = np.diff(np.r_[begin, len(seen)])
    hashed = running_hash(seen, scramble=False)
    begin = np.repeat(begin, length)
    yield hashed(begin, np.arange(len(seen) - len(begin), len(seen)))[at - (len(seen) - len(begin))].view(np.int64) >> 30


def _places(context: np.ndarray, sizes: np.ndarray, steps: np.ndarray, bits: int) -> np.ndarray:
    """Twice the place in a table of 2 ** ``bits`` for each step, plus the bit."""
    context <<= 1
    place = np.repeat(context, sizes)
    place += steps
    place &= (2 << bits) - 1
    return place


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other one in a task's texts."""
    total = np.zeros(65536, np.int64)
    for batch in batches:
        for b in blocks(batch, most=COUNT_BYTES):
            seen, at, _ = framed(*utf8(b.column(0)))
            total += np.bincount(seen[at - 1].astype(np.int64) << 8 | seen[at], minlength=65536)
    yield from block_rows(np.minimum(total, 2**31 - 1))


def count_bits(code: Code):
    """A function that counts zeros and ones at every place of the tables in a task's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.int32(1)  # of the same type as the totals, which is many times faster
        totals = [np.zeros(2 << bits, np.int32) for bits in TABLE_BITS]
        for batch in batches:
            for b in blocks(batch, most=COUNT_BYTES):
                seen, at, _ = framed(*utf8(b.column(0)))
                sizes, steps = code.spell(seen, at)
                for total, context, bits in zip(totals, contexts(seen, at), TABLE_BITS):
                    np.add.at(total, _places(context, sizes, steps, bits), one)
        yield from block_rows(np.concatenate(totals))

    return count


def log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn summed blocks of zeros and ones into log odds of a one, a byte each."""
    for batch in batches:
        out = [odds_of(unpacked(numbers)).tobytes() for numbers in batch.column("numbers")]
        yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("part"), pa.array(out, pa.binary())], ["block", "part", "numbers"])


def odds_of(counts: np.ndarray) -> np.ndarray:
    n = counts.reshape(-1, 2) + 0.15
    return np.clip(np.rint(SCALE * np.log(n[:, 1] / n[:, 0])), -127, 127).astype(np.int8)


@dataclass
class MixingModel:
    """The code, the tables of log odds, and the weights that every text starts with: for the
    last bytes, for the start of the word, and more for the last bytes where that is new."""

    code: Code
    tables: list[np.ndarray]
    start: np.ndarray

    def text_scores(self, data: np.ndarray, bounds: np.ndarray, rate: float = 0.004) -> np.ndarray:
        """Log10 probability of each text with its end."""
        return self.mix(data, bounds, rate)[0]

    def mix(self, data: np.ndarray, bounds: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the texts, and the mean of the weights at their ends."""
        seen, at, in_places = framed(data, bounds)
        sizes, steps = self.code.spell(seen, at)
        # Log odds of the bit that came: turned round where it is 0.
        sign = ((steps & 1) * 2 - 1).astype(np.int8)
        inputs = []
        for table, context, bits in zip(self.tables, contexts(seen, at), TABLE_BITS):
            place = _places(context, sizes, steps, bits)
            place >>= 1
            inputs.append(table.take(place, mode="clip") * sign)
        inputs.append(inputs[0] * (inputs[1] == 0))

        first = np.r_[0, np.cumsum(sizes)][in_places]
        counts = -(-np.diff(first) // STRETCH_BITS)
        text = np.repeat(np.arange(len(counts)), counts)
        starts = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRETCH_BITS
        lengths = np.minimum(first[text + 1] - starts, STRETCH_BITS)
        order = np.argsort(-lengths, kind="stable")
        text, starts, lengths = text[order], starts[order], lengths[order]
        lanes = np.searchsorted(-lengths, -np.arange(STRETCH_BITS), "left").tolist()
        by_time = np.empty((STRETCH_BITS, len(inputs), len(starts)), np.int8)
        for k, x in enumerate(inputs):
            stretches = np.lib.stride_tricks.sliding_window_view(np.r_[x, np.zeros(STRETCH_BITS, np.int8)], STRETCH_BITS)
            by_time[:, k] = stretches[starts].T

        weights = np.repeat(self.start[:, None] / SCALE, len(starts), axis=1).astype(np.float32)
        inverse, total = np.ones(len(starts)), np.zeros(len(starts))
        rate = np.float32(rate / SCALE**2)
        for t, n in enumerate(lanes):
            if not n:
                break
            x, w = by_time[t, :, :n].astype(np.float32), weights[:, :n]
            z = x[0] * w[0]
            z += x[1] * w[1]
            z += x[2] * w[2]
            np.clip(z, -12, 12, out=z)
            np.negative(z, out=z)
            np.exp(z, out=z)
            more = z + 1  # one over the probability of the bit that came
            inverse[:n] *= more
            z /= more
            z *= rate * SCALE
            x *= z
            w += x
            if t % 32 == 31:
                total -= np.log(inverse)
                inverse[:] = 1
        total -= np.log(inverse)
        ends = weights.mean(axis=1, dtype=np.float64) * SCALE if len(starts) else self.start
        return np.bincount(text, total, len(counts)) / np.log(10), ends


def end_weights(model):
    """A function that reads a task's texts with the broadcast ``model`` and adds up the weights at their ends, by bytes read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(3), 0
        for batch in batches:
            for b in blocks(batch, most=TEXT_BYTES):
                data, bounds = utf8(b.column(0))
                size = len(data) + len(bounds) - 1
                total, n = total + size * model.value.mix(data, bounds, 0.01)[1], n + size
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*total.tolist(), n)], ["a", "b", "c", "n"])

    return read


def train(docs: DataFrame, text: str = "text") -> MixingModel:
    """Count every text of ``docs``; then read them all once more, which sets the weights that texts start with."""
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    code = Code.from_pairs(gathered(add_blocks(texts.mapInArrow(count_pairs, BLOCKS)), 65536))
    sums = add_blocks(texts.mapInArrow(count_bits(code), BLOCKS)).mapInArrow(log_odds, BLOCKS)
    tables = np.split(gathered(sums, PLACES, np.int8, BLOCK // 2), np.cumsum([1 << b for b in TABLE_BITS])[:-1])
    model = MixingModel(code, tables, np.array([0.4, 0.4, 0.4]))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    *total, n = texts.mapInArrow(end_weights(shared), "a double, b double, c double, n bigint").agg(*[F.sum(c) for c in "abcn"]).first()
    if n:
        # Rounded, as the order in which tasks are added up changes the last digits.
        model.start = np.round(np.array(total) / n, 6)
    return model


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a task's texts by 64-bit hash, with their counts."""
    for batch in batches:
        found, n = np.unique(np.concatenate([words(*utf8(b.column(0))).hashes for b in blocks(batch)] or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """Words (``word``, ``n``) above the lowest count that at most ``most`` words exceed, to about a tenth."""
    level = F.floor(F.log2("n") * 8)
    sizes = counted.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    least, words_above = None, 0
    for r in sizes:
        words_above += r["words"]
        if words_above > most:
            break
        least = r["level"]
    return counted.where(F.lit(False) if least is None else level >= least)


def text_scores(docs: DataFrame, learn_from: DataFrame, common: int = 1 << 18) -> DataFrame:
    """Scores of every text of ``docs`` by a model of the texts of ``learn_from``.

    Both have ``text``, and a null counts as empty; A-Z are lowered. Returns all columns of
    ``docs`` but ``text`` with ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability as a bag of words, 0.1
    added to each count) and ``score`` (log10 probability by the mixing model). Repeated
    rows are scored alike. Without training texts a text is as likely as its code is short.

    Counts of the most frequent words, at most ``common``, go to every task; other words meet their
    counts in a join. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train(learn_from))
    partial = learn_from.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count_words, "word bigint, n bigint")
    counted = cut_lineage(partial.groupBy("word").agg(F.sum("n").alias("n")))
    n_texts, (n_words, distinct) = learn_from.count(), counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = n_words + n_texts, distinct + (n_texts > 0)
    likely = lambda n: np.log10((n + 0.1) / (tokens + 0.1 * (kinds + 1)))
    top = most_frequent(counted, common).toPandas().sort_values("word")
    often = spark.sparkContext.broadcast((top["word"].to_numpy(np.int64), likely(top["n"].to_numpy(float))))

    @F.arrow_udf("struct<score: double, words: bigint, common: bigint, base: double, rare: array<bigint>>")
    def score(column: pa.Array) -> pa.Array:
        known, value = often.value
        parts = []
        for b in blocks(pa.record_batch([column], ["text"]), most=TEXT_BYTES):
            data, bounds = utf8(b.column(0))
            w = words(data, bounds)
            found = w.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            there = known[at] == found if len(known) else np.zeros(len(found), bool)
            value_sums = np.r_[0, np.cumsum(np.where(there, value[at] if len(known) else 0, 0))][w.bounds]
            seen = np.r_[0, np.cumsum(there)][w.bounds]
            rare = pa.ListArray.from_arrays((w.bounds - seen).astype(np.int32), found[~there])
            parts.append(pa.StructArray.from_arrays(
                [pa.array(model.value.text_scores(data, bounds)), pa.array(np.diff(w.bounds)), pa.array(np.diff(seen)), pa.array(np.diff(value_sums)), rare],
                ["score", "words", "common", "base", "rare"],
            ))
        kind = pa.struct({"score": pa.float64(), "words": pa.int64(), "common": pa.int64(), "base": pa.float64(), "rare": pa.list_(pa.int64())})
        return pa.concat_arrays([pa.array([], kind), *(p.cast(kind) for p in parts)])

    rest = [c for c in docs.columns if c != "text"]
    scored = cut_lineage(docs.select(F.struct(*rest).alias("doc"), score(F.coalesce("text", F.lit(""))).alias("s")).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("s.rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    n = F.coalesce("n", F.lit(0))
    rare = rare.join(counted, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10((n + 0.1) / (tokens + 0.1 * (kinds + 1)))).alias("rare_base"), F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known")
    )
    end = float(likely(n_texts))
    return scored.join(rare, "row", "left").select(
        *[F.col("doc").getField(c).alias(c) for c in rest], (F.col("s.words") + 1).alias("n_tokens"),
        (F.col("s.common") + F.coalesce("rare_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("s.base") + F.coalesce("rare_base", F.lit(0.0)) + F.lit(end)).alias("base_score"), F.col("s.score").alias("score"),
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, by a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return text_scores(docs, docs.where(~F.col("held_out")))
