"""Rank documents for short texts by the words they share, exactly and with few scores in memory.

Documents are searched where they lie. Each task takes a stretch of them, counts the search
terms in it, and goes through every query term by term, rarest first. A document gets an
accumulator when a term first finds it. Once all terms that are left could not lift a new
document to the k-th best partial score, no more accumulators are made, and those that exist are
updated to their exact scores. A task returns its k best documents for each query, and the best of
all tasks are chosen in two steps.

Queries go to the tasks in blocks of bounded size, so any number of them can be searched for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsegraph.llm.words import BLOCK_BYTES, WORD_KINDS, utf8, words
from sparsegraph.session import cut_lineage
from sparsegraph.sources.tables import read_table

#: Bytes that belong to terms: digits, letters and all beyond ASCII.
TERM_KINDS = np.where(np.arange(256) < 128, 0, WORD_KINDS).astype(np.int8)
TERM_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
#: Pairs of a query and a term that are sent to the tasks at once, about 16 bytes each.
SENT = 2_000_000
#: Documents that are searched together.
STRETCH = 4096
#: Groups that the best documents of all tasks are first chosen in.
PARTS = 64


def terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of every term in a text column, in portions that are small also for long texts."""
    data, bounds = utf8(column)
    start = 0
    while start < len(data):
        stop = min(start + BLOCK_BYTES, len(data))
        while stop < len(data):
            # A portion ends after a byte between terms; only one giant term makes it longer.
            gaps = np.flatnonzero(TERM_KINDS[data[max(start, stop - BLOCK_BYTES) : stop]] == 0)
            if len(gaps):
                stop = max(start, stop - BLOCK_BYTES) + int(gaps[-1]) + 1
                break
            stop = min(stop + BLOCK_BYTES, len(data))
        inside = bounds[(bounds > start) & (bounds < stop)] - start
        w = words(data[start:stop], np.r_[0, inside, stop - start], kinds=TERM_KINDS)
        yield np.searchsorted(bounds, w.starts + start, "right") - 1, w.hashes
        start = stop


def query_terms(queries: DataFrame) -> DataFrame:
    """``(item_id, term)``: the distinct terms of each item, as hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, hashes in terms(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows)), pa.array(hashes.view(np.int64))], ["item_id", "term"])

    kind = queries.schema["item_id"].dataType.simpleString()
    return queries.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term bigint").distinct()


def counted(batch: pa.RecordBatch, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each row of a batch, and row, place in the sorted ``wanted`` and count of every wanted term."""
    lengths, held = np.zeros(batch.num_rows, np.int64), []
    for rows, hashes in terms(batch.column("text")):
        lengths += np.bincount(rows, minlength=batch.num_rows)
        at = np.searchsorted(wanted, hashes)
        found = np.r_[wanted, np.uint64(0)][at] == hashes
        found &= at < len(wanted)
        held.append(np.unique(at[found] * batch.num_rows + rows[found], return_counts=True))
    keys, back = np.unique(np.concatenate([np.zeros(0, np.int64), *[k for k, _ in held]]), return_inverse=True)
    times = np.zeros(len(keys), np.int64)
    np.add.at(times, back, np.concatenate([np.zeros(0, np.int64), *[n for _, n in held]]))
    return lengths, keys % batch.num_rows, keys // batch.num_rows, times


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, up to ``STRETCH`` at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, STRETCH):
            yield batch.slice(start, STRETCH)


def corpus_counts(docs: DataFrame, wanted: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents that have a term, all their terms, and the documents that hold each ``wanted`` term."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in stretches(batches):
            lengths, _, term, _ = counted(batch, shared.value)
            holding += np.bincount(term, minlength=len(holding))
            filled, total = filled + int((lengths > 0).sum()), total + int(lengths.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-2, -1, seen]), pa.array(np.r_[filled, total, holding[seen]])], ["term", "n"]
        )

    sums = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(wanted) + 2, np.int64)
    counts[sums["term"].to_numpy() + 2] = sums["n"].to_numpy()
    return int(counts[0]), int(counts[1]), counts[2:]


def best_of_stretch(postings: list[tuple[np.ndarray, np.ndarray]], order: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the ``k`` best scores, best first, and those scores; ``order`` is each row's place among equal scores.

    ``postings`` has rows and what a term adds to their scores, rarest term first. Rows whose score
    stays below ``floor`` are not needed.
    """
    left = np.cumsum([int(added.max()) for _, added in postings][::-1])[::-1]
    n, more = len(order), True
    scores = np.zeros(n, np.int64)
    for (rows, added), most in zip(postings, left.tolist()):
        if more:
            # A row that has no score yet can get at most ``most``.
            reached = np.partition(scores, n - k)[n - k] if n > k and most < scores.max() else 0
            more = most >= max(floor, reached)
        if not more:
            known = scores[rows] > 0
            rows, added = rows[known], added[known]
        scores[rows] += added
    found = np.flatnonzero(scores >= max(floor, 1))
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
    found = found[np.lexsort((order[found], -scores[found]))[:k]]
    return found, scores[found]


def searcher(items: pa.Array, bounds: np.ndarray, places: np.ndarray, wanted: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Callable:
    """A function for ``mapInArrow`` from documents to ``(item_id, doc_id, score, part)``.

    Item i has the terms ``wanted[places[bounds[i] : bounds[i + 1]]]``.
    """
    shared = (items, bounds, places, wanted, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, bounds, places, wanted, weights = shared
        part = TaskContext.get().partitionId() % PARTS
        floors = np.zeros(len(items), np.int64)
        for batch in stretches(batches):
            lengths, rows, term, times = counted(batch, wanted)
            m = 50 + (50 * lengths * n_docs) // max(n_terms, 1)
            added = weights[term] * ((1_000_000_000 * times) // (1000 * times + 20 * m[rows]))
            ends = np.searchsorted(term, np.arange(len(wanted) + 1))
            order = np.empty(batch.num_rows, np.int64)
            order[pc.sort_indices(batch.column("doc_id")).to_numpy()] = np.arange(batch.num_rows)
            found = []
            for i in range(len(items)):
                own = places[bounds[i] : bounds[i + 1]]
                own = own[(ends[own + 1] > ends[own]) & (weights[own] > 0)]
                if len(own):
                    own = own[np.argsort(-weights[own], kind="stable")].tolist()
                    at, scores = best_of_stretch([(rows[ends[t] : ends[t + 1]], added[ends[t] : ends[t + 1]]) for t in own], order, k, int(floors[i]))
                    if len(at) == k:
                        floors[i] = scores[-1]
                    found.append((np.full(len(at), i), at, scores))
            if found:
                i, at, scores = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [items.take(pa.array(i)), batch.column("doc_id").take(pa.array(at)), pa.array(scores), pa.array(np.full(len(i), part))],
                    ["item_id", "doc_id", "score", "part"],
                )

    return search


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each item, all if fewer share a term with it.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Terms are runs of digits, letters and all
    characters beyond ASCII, with A-Z lowered; null and empty texts have none. A term counts once for an item. It weighs
    more the fewer documents hold it, and adds more to a document that repeats it or is short. Equal scores rank by
    ``doc_id``. Rows of one ``item_id`` are one item; repeated documents rank one by one. Terms are told apart by 64-bit hashes.
    """
    pairs = cut_lineage(query_terms(queries))
    blocks = max(1, -(-pairs.count() // SENT))
    item, doc = queries.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        some = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        wanted, places = np.unique(some["term"].to_numpy().view(np.uint64), return_inverse=True)
        n_docs, n_terms, holding = corpus_counts(docs, wanted)
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
        names = some["item_id"].combine_chunks().dictionary_encode("encode")
        bounds = np.searchsorted(names.indices.to_numpy(), np.arange(len(names.dictionary) + 1))
        search = searcher(names.dictionary, bounds, places, wanted, weights, n_docs, n_terms, k)
        found.append(docs.select("doc_id", "text").mapInArrow(search, f"item_id {item}, doc_id {doc}, score bigint, part bigint"))
    best = [F.desc("score"), F.asc("doc_id")]
    some = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*best))).where(F.col("rank") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best))).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
