"""Repair the structure of conversations: turns of user and assistant, after one system turn at most.

A conversation is right if its roles read ``s?(ua)+``, or if it has no turns at all. Cheap edits make any
other one right: give a turn another role, delete it, or insert an empty one. The cheapest
edits are found by parsing. A cell of a span of turns holds, for every class of role sequence,
the least cost of turning the span into that class and the edits that do it. Classes are named
by the first and last role of a sequence. They are the symbols of a grammar in Chomsky normal form,
whose rules join two classes to one. Insertions are closed over in the cells of single turns.

Spans are joined bottom-up by length, in powers of two. A sequence of a class can be cut anywhere and
leaves two sequences of some class, so one cut of a span gives the same cell as all cuts.
Only a few cells are in memory at once, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsegraph.session import cut_lineage

#: Costs of giving a turn another role, deleting it, inserting one, and leaving one cut short.
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
#: Roles that may follow each other.
NEXT = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
#: Anything but ASCII white space.
VISIBLE = r"[^\x20\x09-\x0D]"

#: Cheapest edits by class; classes are a first and a last role, or empty.
Cell = dict[str, tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two spans that follow each other. Equal costs go to the edits that sort first."""
    found: Cell = {}
    for a, (cost_a, edits_a) in left.items():
        for b, (cost_b, edits_b) in right.items():
            if not a or not b or a[1] + b[0] in NEXT:
                kind, way = a[:1] + b[1:] if a and b else a + b, (cost_a + cost_b, edits_a + edits_b)
                if kind not in found or way < found[kind]:
                    found[kind] = way
    return found


#: What insertions alone can make.
INSERTED: Cell = {"": (0, ""), "uu": (INSERT, "I"), "aa": (INSERT, "I"), "ua": (2 * INSERT, "II"), "au": (2 * INSERT, "II")}


@lru_cache
def turn_cell(mark: str) -> Cell:
    """The cell of one turn by its ``mark``: the initial of its role, in upper case if it is cut short; ``-`` if it must go."""
    own: Cell = {"": (DELETE, "D")}
    if mark != "-":
        extra = CUT_SHORT if mark.isupper() else 0
        own |= {r + r: (REROLE + extra, "R") for r in ROLES}
        if mark.lower() in ("s", "u", "a"):
            own[2 * mark.lower()] = (extra, "K")
    return joined(joined(INSERTED, own), INSERTED)


def cheapest(marks: Iterator[str]) -> tuple[int, str]:
    """Cost and edits that make a conversation right: K(eep), R(erole), D(elete) and I(nsert), in order."""
    spans: list[tuple[int, Cell]] = []
    for mark in marks:
        length, cell = 1, turn_cell(mark)
        while spans and spans[-1][0] == length:
            length, cell = 2 * length, joined(spans.pop()[1], cell)
        spans.append((length, cell))
    whole = INSERTED
    for _, cell in reversed(spans):
        whole = joined(cell, whole)
    return min(whole[kind] for kind in ("", "ua", "sa") if kind in whole)


def _rows(batches: Iterator[pa.RecordBatch], types: dict) -> Iterator[tuple]:
    """Rows of ``batches`` as they are needed; notes the type of ``conv_id`` in ``types``."""
    for batch in batches:
        types["conv_id"] = batch.schema.field("conv_id").type
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _batches(rows: Iterator[tuple], types: dict, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Batches of up to ``size`` rows."""
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types.values())], list(types))


def marked_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, turn, role, text, fault, new_turn, illegal)``: every turn with its place from 1, its first
    fault (``blank``, ``duplicate``, ``truncated`` or null), and whether its role may not follow the one before."""
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.substring("role", 1, 1)
    placed = turns.select(
        "*", F.row_number().over(order).alias("place"), F.lag(initial).over(order).alias("before"), (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn")
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = F.when(~F.col("text").rlike(VISIBLE), "blank").when(seen, "duplicate").when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    illegal = F.col("before").isNotNull() & ~F.concat("before", initial).isin(*NEXT)
    return placed.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"), (F.col("new_turn") & F.col("turn").isNotNull()).alias("new_turn"), illegal.alias("illegal"))


def cheapest_edits(marked: DataFrame) -> DataFrame:
    """``(conv_id, cost, edits)`` for each conversation of ``marked_turns``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"conv_id": None, "cost": pa.int64(), "edits": pa.string()}
        turns = groupby(_rows(batches, types), key=lambda row: row[0])
        yield from _batches(((conv_id, *cheapest(row[1] for row in rows)) for conv_id, rows in turns), types, 1000)

    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = marked.select("conv_id", mark.alias("mark"), "place").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return rows.mapInArrow(parse, f"conv_id {marked.schema['conv_id'].dataType.simpleString()}, cost bigint, edits string")


def edited_turns(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """``(conv_id, step, edit, turn, role, text)``: the turns of ``marked`` and all inserted ones, in order and with the
    roles that ``edits`` give them. Deleted turns (``D``) are still there."""

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"conv_id": None, "step": pa.int64(), "edit": pa.string(), "place": pa.int64(), "new_role": pa.string()}

        def each() -> Iterator[tuple]:
            for conv_id, found in _rows(batches, types):
                # Only a system turn at the start makes the number of turns odd.
                place, out = 0, -((len(found) - found.count("D")) % 2)
                for step, edit in enumerate(found):
                    place += edit != "I"
                    yield conv_id, step, edit, None if edit == "I" else place, ROLES["ua"[out % 2]] if edit in "RI" else None
                    out += edit != "D"

        yield from _batches(each(), types)

    kind = marked.schema["conv_id"].dataType.simpleString()
    planned = edits.select("conv_id", "edits").mapInArrow(steps, f"conv_id {kind}, step bigint, edit string, place bigint, new_role string")
    turns = marked.select(F.col("conv_id").alias("own_id"), F.col("place").alias("own_place"), "turn", "role", "text")
    met = planned.join(turns, F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("place") == F.col("own_place")), "left")
    return met.select("conv_id", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repaired(conversations: DataFrame) -> DataFrame:
    """``(conv_id, step, edit, turn, role, text)``: all turns after the cheapest repair of each conversation, in the order of ``step``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns are taken by ``turn``, then
    by role and text; null turns come first, and a null role or text counts as one space. Blank turns and those whose role and text came before are deleted.
    Leaving a turn that ends without ``.``, ``!`` or ``?`` costs a little, and so do new roles, deletions and insertions. Inserted turns are
    empty and have no ``turn``. A conversation of which nothing can stay has no rows. Rows without ``conv_id`` are one conversation.
    """
    marked = cut_lineage(marked_turns(conversations))
    return edited_turns(marked, cheapest_edits(marked)).where("edit <> 'D'")


def digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's lines ``role:text``, joined by newlines in the order of ``step``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"conv_id": None, "sha256": pa.string()}

        def each() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches, types), key=lambda row: row[0]):
                found = hashlib.sha256()
                for n, row in enumerate(rows):
                    found.update(("\n" * (n > 0) + row[1]).encode())
                yield conv_id, found.hexdigest()

        yield from _batches(each(), types)

    rows = turns.select("conv_id", F.concat_ws(":", "role", "text").alias("line"), "step").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return rows.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turn numbers, its faults, roles that may not follow each other, and its repair.

    Input is read as by ``repaired``. ``gaps`` counts missing numbers between the first and the last turn. ``audit`` has one letter per edit (``K``
    keep, ``R`` new role, ``D`` delete, ``I`` insert), the first in alphabetical order of the cheapest. ``repaired_sha256`` is the
    digest of the repaired lines ``role:text``.
    """
    marked = cut_lineage(marked_turns(conversations))
    edits = cut_lineage(cheapest_edits(marked))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"),
    )
    lines = digests(edited_turns(marked, edits).where("edit <> 'D'"))
    same = lambda other: F.col("conv_id").eqNullSafe(F.col(other))
    found = counts.join(edits.withColumnRenamed("conv_id", "edited"), same("edited")).join(lines.withColumnRenamed("conv_id", "hashed"), same("hashed"), "left")
    return found.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
