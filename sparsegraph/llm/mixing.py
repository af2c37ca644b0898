"""Mix sources to target weights by weighted fair queueing.

Documents of a source queue in a shuffled order. A document's virtual finish time is
the number of words its source has sent up to and including it, divided by the
source's target. Sorting all documents by that time interleaves the sources in their
target proportions at every point, and all sources reach their targets at time 1,
where the mix is cut off. A source with a target above its size queues again.

A source may hold most of all rows, so its running sums are taken in hash-sized
cells: one small table adds up whole cells, and windows run inside one cell only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsegraph.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one cell of a source's queue has on average.
CELL_ROWS = 5_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from one row per source with its size.

    Sources take ``weights`` in turn, by code point with null last, and share ``share``
    times all words by them. No target exceeds ``most`` times its source's size; what is
    above goes to the others by weight. With sources in the order in which rising
    shares reach their limit, each is limited exactly if the level that is left when
    all before it are limited reaches its own limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("full_at", F.lit(float(most)) * F.col("source_size") / F.col("weight"))
    order = [F.col("full_at"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(whole) - F.lit(float(most)) * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = ranked.withColumn("level", left / F.sum("weight").over(onward))
    limited = F.col("level") >= F.col("full_at")
    common = F.max(F.when(~limited, F.col("level"))).over(whole)
    target = F.when(limited, F.lit(float(most)) * F.col("source_size")).otherwise(common * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def fair_queue(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17, keep: tuple[str, ...] = ("*",)
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``finish_times`` in a struct ``queue``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; the columns in ``keep`` stay. Size is the number of words (none
    for a null or empty text). ``finish_times`` has one virtual finish time for each time
    the mix takes the document: none if the mix ends before its turn, at most ``most``. A
    document is in if at least half of it lies before time 1, so a source misses its target
    by half a document at most. A null source is a source of its own. The order depends
    on ``doc_id``, the text and ``seed`` alone; equal rows are interchangeable.
    """
    if most < share:
        raise ValueError("sources can't give more than most times their words")
    sized = docs.select(
        F.struct(*keep).alias("doc"), F.coalesce("source", F.lit("")).alias("source_name"), F.col("source").isNull().alias("no_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")).alias("turn"), F.xxhash64("text").alias("tie"),
    )
    key = ["source_name", "no_source"]
    cells = max(64, docs.count() // CELL_ROWS)
    sized = sized.withColumn("cell", F.pmod("turn", F.lit(cells)))
    per_cell = sized.groupBy(*key, "cell").agg(F.sum("size").alias("cell_size"))
    sums = per_cell.groupBy(*key).agg(F.sum("cell_size").alias("source_size")).withColumn("source", F.when(~F.col("no_source"), F.col("source_name")))
    targets = source_targets(sums.select("source", "source_size"), weights, share, most).select(
        F.coalesce("source", F.lit("")).alias("source_name"), F.col("source").isNull().alias("no_source"), "source_size", "target"
    )
    ahead = Window.partitionBy(*key).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_cell.withColumn("ahead", F.coalesce(F.sum("cell_size").over(ahead), F.lit(0))).drop("cell_size").join(targets, key)
    inside = Window.partitionBy(*key, "cell").orderBy("turn", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = sized.join(starts, [*key, "cell"]).withColumn("sent", F.col("ahead") + F.sum("size").over(inside))
    passes = F.array(*[F.col("sent") + i * F.col("source_size") for i in range(most)])
    times = F.transform(F.filter(passes, lambda sent: (sent - F.col("size") / 2 <= F.col("target")) & (F.col("size") > 0)), lambda sent: sent / F.col("target"))
    return queued.select("doc.*", F.struct("size", "source_size", "target", times.alias("finish_times")).alias("queue"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as it takes them, in global order
    of virtual finish time. Options are those of ``fair_queue``. Documents without words
    are not part of a mix."""
    names = [c for c in docs.columns]
    queued = fair_queue(docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source"), keep=("doc",), **options)
    taken = queued.select("doc", F.explode("queue.finish_times").alias("finish"))
    return taken.orderBy("finish").select(*[F.col("doc").getField(c).alias(c) for c in names])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2 and 1 in turn
    and that has one and a half times all words; no document comes in more than twice."""
    queued = fair_queue(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"), keep=("doc_id",))
    queue = F.col("queue")
    taken = queue["size"] * F.size(queue["finish_times"])
    return queued.select("doc_id", queue["size"].alias("size"), queue["source_size"].alias("source_size"), queue["target"].alias("target"), taken.alias("taken"))
