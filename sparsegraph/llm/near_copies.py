"""Link documents whose five-word shingles overlap, by prefixes of token combinations.

Two sets of shingles with a Jaccard similarity of 0.8 share most of them. Order all
shingles with rare ones first: then sets that are similar share one among the first few of
each (the prefix), so only documents that meet in such a shingle need to be compared.
Shingles that many documents hold make poor meeting points. Where a prefix reaches them, they
are dealt into classes, the prefix is extended by one shingle for each class, and pairs of
shingles of one class are the meeting points.

Groups of copies can be large, so documents are not compared in all pairs. Equal sets are
one node from the start. At every meeting point, nodes are first compared with the one that has
least of its own; only those that end up in different groups are then compared with each other.
How far down a set its meeting point lies bounds the overlap from above, and so does a small
histogram of each set. So whole sets are only fetched for pairs that can be similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsegraph.llm.sums import BLOCKS, add_blocks, block_rows, gathered
from sparsegraph.llm.words import blocks, mix, shingle_sets, utf8, words
from sparsegraph.operators.components import connected_components
from sparsegraph.session import cut_lineage, drop_scratch, release_scratch, store_state
from sparsegraph.sources.tables import read_table

#: A shingle is frequent if so many documents hold it, and one in so many. The second keeps the list
#: of frequent shingles within 10,000 times the mean size of a set.
MANY, FREQUENT = 16, 10_000
#: Sizes of sets that meet are told apart in steps of this factor.
STEP = 1.04
#: Classes of the histograms, and of the filter that finds texts whose sets are needed.
CLASSES, FILTER = 256, 1 << 22


def needed(size: int, percent: int) -> int:
    """The least overlap of a set of ``size`` with any set that it is similar to."""
    return -(-size * percent // 100)


def frequent_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that come up often within a stretch of one task's texts, with their counts.

    A shingle that is frequent overall is so in some stretches, so few are missed; a miss
    makes a poor meeting point, not a lost link.
    """
    held, texts, size = [], 0, 0

    def flush() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        often = n >= max(2, texts // (2 * FREQUENT))
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often].astype(np.int64))], ["shingle", "n"])

    for batch in batches:
        for b in blocks(batch):
            shingles, _ = shingle_sets(words(*utf8(b.column(0))))
            held.append(shingles)
            texts, size = texts + b.num_rows, size + len(shingles)
            if size > 4_000_000:
                yield flush()
                held, texts, size = [], 0, 0
    if held:
        yield flush()


def classes(n: int) -> int:
    """How many classes the frequent shingles of a set of size ``n`` are dealt into: a sixteenth to a quarter of it."""
    return 1 << max(0, (n.bit_length() - 1) // 2 * 2 - 2)


def meeting_points(shingles: np.ndarray, level: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of one set, and the most it can share with another set that it first meets there.

    Any similar set has at least one of the signatures too. ``level`` is 0 for rare shingles and grows with
    the number of documents that hold one.
    """
    n = len(shingles)
    prefix = n - needed(n, percent) + 1
    rare = shingles[level == 0][:prefix]
    points, rest = [rare], [n - np.arange(len(rare))]
    missing = prefix - len(rare)
    if n and missing:
        common = shingles[level > 0][np.argsort(level[level > 0], kind="stable")]
        # Similar sets use the same number of classes at least once: that of the larger one.
        for number in {classes(n), classes(n * 100 // percent)}:
            kind = (mix(common) % np.uint64(number)).astype(np.int64)
            first = np.zeros(len(common), bool)
            first[np.unique(kind, return_index=True)[1]] = True
            # Sets that share no two shingles of a class share one of each class at most.
            end = int(np.searchsorted(np.cumsum(~first), missing)) + 1
            most = n - len(rare) - np.arange(len(common)) + np.cumsum(first) - first
            order = np.argsort(kind[:end], kind="stable")
            for apart in range(1, len(order)):
                at = np.flatnonzero(kind[order[apart:]] == kind[order[:-apart]])
                if not len(at):
                    break
                i, j = order[at], order[at + apart]
                points.append(mix(common[i] * np.uint64(3) + mix(common[j] + np.uint64(number))))
                rest.append(most[j])
    return np.concatenate(points), np.concatenate(rest)


def set_nodes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(shingles))]
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def indexed(docs: DataFrame, frequent: np.ndarray, levels: np.ndarray, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (alike for equal sets, null for none), ``points`` with the ``rest`` that
    can be shared from there on, and ``shape``, the histogram of the set (left out of sets too large for it)."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, levels))

    @F.arrow_udf("struct<n: bigint, node: bigint, points: array<bigint>, rest: array<bigint>, shape: binary>")
    def index(column: pa.Array) -> pa.Array:
        frequent, levels = shared.value
        sizes, nodes, points, shapes = [], [], [], []
        for b in blocks(pa.record_batch([column], ["text"])):
            shingles, bounds = shingle_sets(words(*utf8(b.column(0))))
            at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
            level = np.where(frequent[at] == shingles, levels[at], 0) if len(frequent) else np.zeros(len(shingles), np.int8)
            sizes.append(np.diff(bounds))
            nodes.append(set_nodes(shingles, bounds))
            rows = np.repeat(np.arange(b.num_rows), sizes[-1])
            shape = np.bincount(rows * CLASSES + (shingles % np.uint64(CLASSES)).astype(np.int64), minlength=b.num_rows * CLASSES).reshape(-1, CLASSES)
            shapes += [h.astype(np.uint8).tobytes() if top < 256 else None for h, top in zip(shape, shape.max(axis=1, initial=0))]
            points += [meeting_points(shingles[a:z], level[a:z], percent) for a, z in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        n = np.concatenate([np.zeros(0, np.int64), *sizes])
        node = np.concatenate([np.zeros(0, np.uint64), *nodes]).view(np.int64)
        ends = np.r_[0, np.cumsum([len(p) for p, _ in points])].astype(np.int32)
        point = np.concatenate([np.zeros(0, np.uint64), *(p for p, _ in points)]).view(np.int64)
        rest = np.concatenate([np.zeros(0, np.int64), *(r for _, r in points)])
        return pa.StructArray.from_arrays(
            [pa.array(n), pa.array(node, mask=n == 0), *(pa.ListArray.from_arrays(ends, v) for v in (point, rest)), pa.array(shapes, pa.binary())],
            ["n", "node", "points", "rest", "shape"],
        )

    rows = docs.select("doc_id", index(F.coalesce("text", F.lit(""))).alias("x"))
    return rows.select("doc_id", F.col("x.n").alias("n_shingles"), "x.node", "x.points", "x.rest", "x.shape")


def document_index(docs: DataFrame, percent: int) -> DataFrame:
    """``indexed`` documents, with the shingles counted that many of them hold."""
    found = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(frequent_here, "shingle bigint, n bigint")
    often = found.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= max(MANY, docs.count() / FREQUENT))
    often = often.select("shingle", F.floor(F.log2("n")).cast("tinyint").alias("level")).toPandas()
    frequent, levels = often["shingle"].to_numpy(np.int64).view(np.uint64), often["level"].to_numpy(np.int8)
    order = np.argsort(frequent)
    return store_state(indexed(docs, frequent[order], levels[order], percent))


def _similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``, sizes and shapes) whose histograms leave room for a link."""

    @F.arrow_udf("boolean")
    def overlap(n_a: pa.Array, n_b: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        keep = np.ones(len(a), bool)
        both = np.flatnonzero(a.is_valid().to_numpy(False) & b.is_valid().to_numpy(False))
        if len(both):
            x, y = (np.frombuffer(b"".join(c.take(pa.array(both)).to_pylist()), np.uint8).reshape(-1, CLASSES) for c in (a, b))
            keep[both] = _similar(np.minimum(x, y).sum(axis=1, dtype=np.int64), n_a.to_numpy()[both], n_b.to_numpy()[both], percent)
        return pa.array(keep)

    return pairs.where(overlap("n_a", "n_b", "shape_a", "shape_b")).select("a", "b")


def sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, shingles)`` for all ``nodes`` and some others, read from the texts again.

    What each task knows of ``nodes`` is a filter of fixed size, so no text is shuffled.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FILTER, np.int32)
        for b in batches:
            total[b.column("node").to_numpy() % FILTER] = 1
        yield from block_rows(total)

    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(gathered(add_blocks(nodes.mapInArrow(mark, BLOCKS)), FILTER) > 0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            for b in blocks(batch):
                shingles, bounds = shingle_sets(words(*utf8(b.column("text"))))
                node = set_nodes(shingles, bounds).view(np.int64)
                at = np.flatnonzero(marked[node % FILTER] & (np.diff(bounds) > 0))
                sets = [shingles[bounds[i] : bounds[i + 1]].tobytes() for i in at.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(sets, pa.binary())], ["node", "shingles"])

    found = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(read, "node bigint, shingles binary")
    return found.groupBy("node").agg(F.first("shingles").alias("shingles"))


def verified(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of nodes (``a``, ``b``) that are similar, by their whole sets."""
    sets = cut_lineage(sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("node"))))

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a), bool)
        for i in range(len(a)):
            x, y = (np.frombuffer(c[i].as_buffer(), np.uint64) for c in (a, b))
            x, y = (x, y) if len(x) <= len(y) else (y, x)
            shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            out[i] = _similar(shared, len(x), len(y), percent)
        return pa.array(out)

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return cut_lineage(pairs.join(left, "a").join(right, "b").where(linked("x", "y")).select("a", "b"))


def meetings(index: DataFrame) -> DataFrame:
    """``(point, node, n, rest)``: meeting points of two nodes or more."""
    some = index.where("node is not null")
    points = some.select(F.explode("points").alias("point"), "node")
    shared = cut_lineage(points.groupBy("point").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last").select("point"))
    release_scratch(index.sparkSession)
    placed = some.select("node", F.col("n_shingles").alias("n"), F.explode(F.arrays_zip("points", "rest")).alias("at"))
    return cut_lineage(placed.select("at.points", "node", "n", "at.rest").withColumnRenamed("points", "point").join(shared, "point").distinct())


def _room(percent: int) -> Column:
    """Whether two nodes ``a`` and ``b`` can be similar if they first meet at this point."""
    return F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent


def _side(met: DataFrame, side: str) -> DataFrame:
    return met.withColumnsRenamed({"node": side} | {c: f"{c}_{side}" for c in ("n", "rest", "group", "outside")})


def centred(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of every node and the centre of each of its points: the node with least of its own."""
    centre = met.groupBy("point").agg(F.min(F.struct((F.col("n") - F.col("rest")).alias("own"), "node", "n", "rest")).alias("c"))
    pairs = _side(met, "b").join(_side(centre.select("point", "c.node", "c.n", "c.rest"), "a"), "point").where("a <> b")
    return pairs.where(_room(percent)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def untried(met: DataFrame, edges: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that meet and can be similar but are still in different groups of ``edges``.

    At each point, nodes outside its largest group are paired with all others whose size leaves room for a link.
    """
    groups = connected_components(edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnsRenamed({"id": "node", "label": "group"})
    grouped = cut_lineage(met.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")))
    most = grouped.groupBy("point", "group").agg(F.count("*").alias("n")).groupBy("point").agg(
        F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups")
    ).where("groups > 1").drop("groups")
    split = cut_lineage(grouped.join(cut_lineage(most), "point").withColumn("outside", F.col("group") != F.col("largest")).drop("largest"))
    step = lambda n: F.floor(F.log(n) / math.log(STEP))
    # The smaller set of a pair waits at its own size; the larger one looks at all sizes that leave room.
    least, top = F.col("n") * percent / 100, F.least("n", F.col("rest") * (100 + percent) / percent - F.col("n"))
    smaller = _side(split.withColumn("size", step(F.col("n"))), "a")
    larger = _side(split.where(top >= least).withColumn("size", F.explode(F.sequence(step(least * 0.9999), step(top * 1.0001)))), "b")
    found = [
        x.join(y, ["point", "size"]).where("n_a <= n_b and group_a <> group_b").where(_room(percent)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        for x, y in ((smaller.where("outside_a"), larger), (smaller.where("not outside_a"), larger.where("outside_b")))
    ]
    return found[0].unionByName(found[1]).distinct()


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked if their sets of distinct five-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest ``doc_id`` that links
    lead to. A-Z are lowered, words are split at ASCII white space, and fewer than five words are
    one shingle. A null text or one without words has no shingles and no links. Rows may
    repeat. Shingles are told apart by 64-bit hashes. ``percent`` is 67 or more.
    """
    index = document_index(docs, percent)
    met = meetings(index)
    release_scratch(docs.sparkSession)
    nodes = cut_lineage(index.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("shape").alias("shape")))
    rows = cut_lineage(index.select("doc_id", "n_shingles", "node"))
    # The meeting points take most of the disk and are not needed any more.
    drop_scratch(index)

    def links(pairs: DataFrame) -> DataFrame:
        a, b = (nodes.select(F.col("node").alias(k), F.col("n").alias(f"n_{k}"), F.col("shape").alias(f"shape_{k}")) for k in "ab")
        near = cut_lineage(possible(pairs.join(a, "a").join(b, "b"), percent))
        release_scratch(docs.sparkSession)
        return verified(docs, near, percent)

    tried = cut_lineage(centred(met, percent))
    edges = links(tried)
    rest = cut_lineage(untried(met, edges, percent).join(tried, ["a", "b"], "left_anti"))
    # What led to these pairs can be deleted before whole sets are shuffled.
    del met, tried
    release_scratch(docs.sparkSession)
    edges = edges.unionByName(links(rest))

    groups = connected_components(edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnsRenamed({"id": "node", "label": "group"})
    named = nodes.select("node").join(groups, "node", "left").select("node", F.coalesce("group", "node").alias("group"))
    first = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    least = cut_lineage(first.join(named, "node"))
    smallest = cut_lineage(least.groupBy("group").agg(F.min("first").alias("component_id")))
    labels = cut_lineage(least.join(smallest, "group").select("node", "component_id"))
    return rows.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def first_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one of smallest ``doc_id``.

    All columns stay. Documents without words are no copies of each other. Rows are told apart by all
    their columns, as a ``doc_id`` may be null or shared by different texts.
    """
    row = F.struct("doc_id", F.xxhash64(*docs.columns).alias("row"))
    kept = near_copies(docs.select(row.alias("doc_id"), "text"), percent).where("doc_id = component_id").select(F.col("doc_id.row").alias("row")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(*docs.columns).alias("row")).join(kept, "row", "left_semi")
    return rows.dropDuplicates(["row"]).select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its number of shingles and the first of its near copies."""
    return near_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))
