"""Deal documents out to shards of equal row counts, with linked documents together.

Balanced label propagation: every document starts in a shard by hash. In each round the
documents that share a link vote for the shard that most of them are in, and those
elsewhere move there as far as the shard has places. Documents without links have no
preference; at the end they fill what is left, so that counts are at most one apart.

What reaches Spark's driver is one number per shard and priority class, however many
documents there are. A group too large for a shard moves in part, and after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsegraph.session import cut_lineage
from sparsegraph.sources.tables import read_table

#: Priority classes in which moves are admitted, and cells in which rows are numbered.
CLASSES = 1024


def _case(values: list[int], index: Column) -> Column:
    """The value at ``index`` of a short list."""
    return F.element_at(F.array(*[F.lit(int(v)).cast("long") for v in values]), (index + 1).cast("int"))


def propagate(state: DataFrame, shards: int, total: int, rounds: int) -> DataFrame:
    """Move rows of ``state`` (``link``, ``pick``, ``shard``) towards their links' shards.

    Adds ``linked``: 2 if other rows have the same link, 1 if those are more than a shard
    holds, else 0. Groups that fit are placed first and as if the others weren't there; a
    shard that had to refuse some gets no more votes. Stops when nobody wants to or can
    move, or after ``rounds``.
    """
    places, full = total // shards, [False] * shards
    for number in range(rounds):
        votes = state.groupBy("link", "shard").agg(F.count("*").alias("n"))
        members = votes.groupBy("link").agg(F.sum("n").alias("members")).where("members > 1")
        fits = F.col("members") <= places
        # Who is together already stays so, also in a full shard.
        counts = ~fits | (F.col("n") == F.col("members")) | (_case(full, F.col("shard")) == 0)
        wanted = F.max_by("shard", F.when(counts, F.struct("n", F.xxhash64("link", "shard", F.lit(number)))))
        best = cut_lineage(votes.join(members, "link").groupBy("link", "members").agg(wanted.alias("wanted")))
        # A group larger than a thousandth of a shard is admitted row by row.
        unit = F.when(F.col("members") * CLASSES > places, F.col("pick")).otherwise(F.lit(0))
        state = cut_lineage(
            state.drop("linked", "wanted", "class").join(best, "link", "left")
            .withColumn("linked", F.when(F.col("members").isNull(), 0).when(fits, 2).otherwise(1))
            .withColumn("class", F.pmod(F.xxhash64("link", unit), F.lit(CLASSES)))
            .drop("members")
        )
        movers = state.where("linked > 0 and shard <> wanted").groupBy("linked", "wanted", "class").agg(F.count("*").alias("n")).collect()
        here = {(r["linked"], r["shard"]): r["n"] for r in state.where("linked > 0").groupBy("linked", "shard").agg(F.count("*").alias("n")).collect()}
        admitted, moved = {1: [0] * shards, 2: [0] * shards}, 0
        for shard in range(shards):
            room = places
            for linked in (2, 1):
                room -= here.get((linked, shard), 0)
                admitted[linked][shard] = CLASSES
                for r in sorted((r for r in movers if r["wanted"] == shard and r["linked"] == linked), key=lambda r: r["class"]):
                    if r["n"] > room:
                        admitted[linked][shard] = r["class"]
                        full[shard] |= linked == 2
                        break
                    room, moved = room - r["n"], moved + r["n"]
        if not moved and not any(full):
            break
        below = F.when(F.col("linked") == 2, _case(admitted[2], F.col("wanted"))).otherwise(_case(admitted[1], F.col("wanted")))
        goes = (F.col("linked") > 0) & F.col("wanted").isNotNull() & (F.col("class") < below)
        state = state.withColumn("shard", F.when(goes, F.col("wanted")).otherwise(F.col("shard")))
    return state


def even_shards(state: DataFrame, shards: int, total: int) -> DataFrame:
    """Number the rows of each shard from 0 and pass on those beyond its even share.

    Rows without links are passed on first, then those of groups too large for a shard.
    """
    cell = ["shard", "linked", "cell"]
    state = state.withColumn("cell", F.pmod("pick", F.lit(CLASSES)))
    cells = state.groupBy(*cell).agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("shard").orderBy(F.desc("linked"), "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0))).drop("n")
    inside = Window.partitionBy(*cell).orderBy("pick", "doc_id", "link")
    numbered = state.join(starts, cell).withColumn("slot", (F.col("ahead") + F.row_number().over(inside) - 1).cast("long"))
    found = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    held = [found.get(s, 0) for s in range(shards)]
    share = [total // shards + (s < total % shards) for s in range(shards)]
    over = [max(0, h - s) for h, s in zip(held, share)]
    free = [max(0, s - h) for h, s in zip(held, share)]
    surplus = F.when(F.col("slot") >= _case(share, F.col("shard")), F.col("slot") - _case(share, F.col("shard")) + _case([sum(over[:s]) for s in range(shards)], F.col("shard")))
    new_shard, new_slot = F.col("shard"), F.col("slot")
    for s in range(shards):
        first = sum(free[:s])
        takes = surplus.isNotNull() & (surplus >= first) & (surplus < first + free[s])
        new_shard = F.when(takes, F.lit(s)).otherwise(new_shard)
        new_slot = F.when(takes, surplus - first + held[s]).otherwise(new_slot)
    return numbered.select(*[c for c in state.columns if c not in ("shard", "cell")], new_shard.cast("int").alias("shard"), new_slot.alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 8, link: Column | None = None, rounds: int = 5) -> DataFrame:
    """``(doc_id, size, text_crc32, link, shard, slot)`` for every row of ``docs``.

    Row counts of shards are at most one apart and ``slot`` numbers a shard's rows from
    0. ``link`` says which documents belong together, by default those of equal text; a null
    link belongs to nobody. ``size`` is the text's UTF-8 bytes plus 1. A null text counts as
    empty; repeated rows each get a slot; an empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    text = F.coalesce("text", F.lit(""))
    pick = F.xxhash64("doc_id")
    state = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.xxhash64(text) if link is None else link).cast("string").alias("link"), pick.alias("pick"),
        F.pmod(F.shiftrightunsigned(pick, 32), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("linked"),
    ))
    total = state.count()
    placed = even_shards(propagate(state, shards, total, rounds), shards, total)
    return placed.select("doc_id", "size", "text_crc32", "link", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, equal texts together."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
