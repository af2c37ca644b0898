"""Find passages of benchmark items in documents, so that no model trains on its own tests.

Every run of ten words of an item is a window, and a document that holds one is contaminated. A
document holds a window only if it holds all its shingles (runs of four words), so its rarest
shingle alone finds every candidate: that is the prefix of a set join that asks for full
containment. Documents are first joined with all shingles of the items, which few texts
share. What is found gives the counts that order shingles by rarity, and the places against which
a candidate's whole window is checked, so texts are neither shuffled nor read again.

All of it is DataFrame expressions. Long texts are cut into overlapping pieces, so no row
grows with a text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsegraph.session import cut_lineage
from sparsegraph.sources.tables import read_table

#: What lies between words once A-Z are lowered: ASCII but for digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a shingle, and in a piece of a long text.
SHINGLE, PIECE = 4, 4096
#: Up to so many item shingles, of 8 bytes each, go to every task; more are joined by a shuffle.
SENT = 2_000_000


def spaced(text: Column) -> Column:
    """The words of a text, each with one space after it; empty for null and for none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.ltrim(F.regexp_replace(F.concat(lowered, F.lit(" ")), BETWEEN, " "))


def _n_words(words: Column) -> Column:
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))


def word_runs(words: Column, size: int) -> Column:
    """Every run of ``size`` words of a ``spaced`` text, in order."""
    return F.regexp_extract_all(words, F.lit(r"(?<![^ ])(?=((?:[^ ]++ ){%d}))" % size), F.lit(1))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``(window, length, item_ids, shingles)``: each distinct window with its number of words, the ids of
    its items, and the hashes of its shingles in order. An item of fewer than ``size`` words is one window."""
    words = items.select("item_id", spaced(F.col("text")).alias("words")).where("words <> ''")
    runs = F.when(_n_words(F.col("words")) >= size, word_runs(F.col("words"), size)).otherwise(F.array("words"))
    windows = words.select("item_id", F.explode(runs).alias("window")).groupBy("window").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("item_ids")
    )
    length, parts = _n_words(F.col("window")), word_runs(F.col("window"), SHINGLE)
    parts = F.when(length >= SHINGLE, parts).otherwise(F.array("window"))
    return windows.select("window", length.alias("length"), "item_ids", F.transform(parts, lambda run: F.xxhash64(run)).alias("shingles"))


def shared_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, place, shingle)``: where documents hold a shingle of ``windows``, by word from 0."""
    wanted = windows.select(F.explode("shingles").alias("shingle")).distinct()
    if wanted.count() <= SENT:
        wanted = F.broadcast(wanted)
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]
    piece = r"(?=((?:[^ ]++ ){1,%d}+))(?:[^ ]++ ){1,%d}+" % (PIECE + SHINGLE - 1, PIECE)
    pieces = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.regexp_extract_all(spaced(F.col("text")), F.lit(piece), F.lit(1))).alias("piece", "words")
    )
    found = None
    for size in sizes:
        runs = pieces.select("doc_id", "text_hash", "piece", F.posexplode(word_runs(F.col("words"), size)).alias("at", "run")).where(F.col("at") < PIECE)
        some = runs.select("doc_id", "text_hash", (F.col("piece").cast("long") * PIECE + F.col("at")).alias("place"), F.xxhash64("run").alias("shingle"))
        some = some.join(wanted, "shingle", "left_semi")
        found = some if found is None else found.unionByName(some)
    return found


def occurrences(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``(doc_id, text_hash, start, length, item_ids)``: every occurrence of a window of ``items`` in ``docs``.

    ``start`` counts words from 0. ``text_hash`` tells rows of equal ``doc_id`` apart; equal rows count once.
    Null and empty texts hold nothing and are held by nothing. Shingles are compared by 64-bit hashes, all
    those of a window together.
    """
    windows = cut_lineage(item_windows(items, size))
    found = cut_lineage(shared_shingles(docs, windows).distinct())
    counts = found.groupBy("shingle").agg(F.count("*").alias("n"))
    listed = windows.select("window", F.posexplode("shingles").alias("offset", "shingle")).join(counts, "shingle", "left")
    rarest = listed.groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest")).where("rarest.n > 0")
    prefixes = cut_lineage(rarest.join(windows, "window").select("rarest.shingle", "rarest.offset", "length", "item_ids", "shingles"))

    near = Window.partitionBy("doc_id", "text_hash").orderBy("place").rangeBetween(-size, size)
    placed = found.withColumn("near", F.collect_list(F.struct("place", "shingle")).over(near))
    start = F.col("place") - F.col("offset")
    met = placed.join(prefixes, "shingle").select("doc_id", "text_hash", start.alias("start"), "length", "item_ids", "shingles", "near")
    inside = F.filter("near", lambda x: (x["place"] >= F.col("start")) & (x["place"] < F.col("start") + F.size("shingles")))
    return met.where(F.transform(inside, lambda x: x["shingle"]) == F.col("shingles")).drop("shingles", "near")


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids)`` for every row of ``docs``: its words, those inside an occurrence of a
    window of ``items``, and the sorted ids of the items that have one there.

    Words are runs of digits, letters and all characters beyond ASCII, with A-Z lowered. A window is ``size`` words in
    a row, or a whole shorter item. Null and empty texts have no words. An item without an id marks words but is not listed.
    """
    found = cut_lineage(occurrences(docs, items, size))
    key = ["doc_id", "text_hash"]
    before = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    hits = found.select(*key, fresh.alias("fresh")).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    listed = found.select(*key, F.explode("item_ids").alias("item_id")).groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    marked = hits.join(listed, [hits["text_hash"] == listed["text_hash"], hits["doc_id"].eqNullSafe(listed["doc_id"])], "left").select(
        hits["doc_id"].alias("id"), hits["text_hash"].alias("hash"), "n_hit", "item_ids"
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _n_words(spaced(F.col("text"))).cast("long").alias("n_words"))
    joined = rows.join(marked, (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and in how many items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
