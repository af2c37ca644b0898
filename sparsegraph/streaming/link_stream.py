"""Structured Streaming jobs over the link stream.

The stream is a folder of Parquet files with the ``links`` schema, read in arrival
order. A delivery can be re-delivered hours later as an exact copy (same
``link_id``), so every job first drops copies with Spark's stateful
``dropDuplicates`` on ``link_id``: the state store remembers every id seen, keyed
and partitioned by id, and survives restarts through the checkpoint. No watermark
is set, because nothing bounds how late a copy may come; on a cluster the RocksDB
state store provider keeps that state on local disk instead of the heap.

Results are stored so that a retried micro-batch changes nothing:

* append-only outputs use the exactly-once file sink;
* keyed tables are upserted as a log: micro-batch ``b`` writes the rows it changed
  to ``table/batch=b`` (replaced if the batch runs again) and readers take, per key,
  the row of the latest batch (``read_upserted``);
* whole results are versioned: micro-batch ``b`` writes ``table/batch=b`` and
  readers take the latest complete version (``read_latest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsegraph.operators.components import connected_components
from sparsegraph.session import is_complete, list_folders, path_exists

LINK_SCHEMA = "link_id BIGINT, src BIGINT, dst BIGINT, created_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"


def open_link_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                     name_glob: str | None = None) -> DataFrame:
    """The link stream from the Parquet files under ``path``, oldest files first."""
    reader = spark.readStream.schema(LINK_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(path)


def _batches(spark: SparkSession, table: str) -> list[int]:
    names = list_folders(spark, table)
    done = [int(n.split("=", 1)[1]) for n in names if n.startswith("batch=")]
    return sorted(b for b in done if is_complete(spark, f"{table.rstrip('/')}/batch={b}"))


def read_upserted(spark: SparkSession, table: str, key: str, schema: str) -> DataFrame:
    """The current rows of an upsert log: per key, the row of the latest batch."""
    if not _batches(spark, table):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(table)
    value_cols = [c for c in log.columns if c not in (key, "batch")]
    latest = log.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.col("batch")).alias("row")
    )
    return latest.select(key, "row.*")


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The latest complete version of a versioned result table."""
    done = _batches(spark, table)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table.rstrip('/')}/batch={done[-1]}")


def _run(query_builder, checkpoint: str, once: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _sub(work_dir: str, name: str) -> str:
    return f"{work_dir.rstrip('/')}/{name}"


# Deduplicated deliveries.


def unique_deliveries(stream: DataFrame) -> DataFrame:
    """The stream with every ``link_id`` once, on its first arrival."""
    return stream.dropDuplicates(["link_id"])


def dedup_links(stream: DataFrame, work_dir: str, once: bool = True):
    """Append each delivery once to the Parquet table ``work_dir/table``."""
    writer = unique_deliveries(stream).writeStream.format("parquet").outputMode("append").option(
        "path", _sub(work_dir, "table")
    )
    return _run(writer, _sub(work_dir, "checkpoint"), once)


def read_dedup_links(spark: SparkSession, work_dir: str) -> DataFrame:
    table = _sub(work_dir, "table")
    if not path_exists(spark, table):
        return spark.createDataFrame([], LINK_SCHEMA)
    return spark.read.schema(LINK_SCHEMA).parquet(table)


# Out-degrees and their distribution.


def _degree_updates(stream: DataFrame) -> DataFrame:
    unique = unique_deliveries(stream.select("link_id", "src")).where(F.col("src").isNotNull())
    return unique.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))


DEGREE_SCHEMA = "id BIGINT, degree BIGINT"
DISTRIBUTION_SCHEMA = "degree BIGINT, num_nodes BIGINT"


def out_degree_upsert(stream: DataFrame, work_dir: str, once: bool = True):
    """Keep ``work_dir/degrees`` (id, degree) current: each micro-batch upserts the
    vertices whose count changed. A late copy is dropped before counting."""
    table = _sub(work_dir, "degrees")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{table}/batch={batch_id}"
        )

    writer = _degree_updates(stream).writeStream.outputMode("update").foreachBatch(upsert)
    return _run(writer, _sub(work_dir, "checkpoint"), once)


def read_out_degrees(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_upserted(spark, _sub(work_dir, "degrees"), "id", DEGREE_SCHEMA)


def degree_distribution_stream(stream: DataFrame, work_dir: str, once: bool = True):
    """Maintain the out-degree distribution: each micro-batch upserts the changed
    degrees and writes a new version of ``work_dir/distribution``."""
    degrees = _sub(work_dir, "degrees")
    result = _sub(work_dir, "distribution")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(
            f"{degrees}/batch={batch_id}"
        )
        current = spark.read.parquet(degrees).where(F.col("batch") <= batch_id)
        latest = current.groupBy("id").agg(F.max_by("degree", "batch").alias("degree"))
        hist = latest.groupBy("degree").agg(F.count("*").alias("num_nodes"))
        hist.write.mode("overwrite").parquet(f"{result}/batch={batch_id}")

    writer = _degree_updates(stream).writeStream.outputMode("update").foreachBatch(update)
    return _run(writer, _sub(work_dir, "checkpoint"), once)


def read_degree_distribution(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_latest(spark, _sub(work_dir, "distribution"), DISTRIBUTION_SCHEMA)


# Hourly counts by event time.

HOURLY_SCHEMA = "hour TIMESTAMP_NTZ, deliveries BIGINT, sources BIGINT"


def hourly_link_counts(stream: DataFrame, work_dir: str, once: bool = True):
    """Deliveries and distinct sources per event-time hour, updated whenever rows for
    an hour arrive, however late. Deliveries and (hour, source) pairs are made unique
    by one stateful deduplication; an hour's counts are upserted into ``work_dir/hourly``."""
    table = _sub(work_dir, "hourly")
    # Taking minutes and seconds off keeps the session's time zone out of it.
    hour = F.expr("created_at - make_dt_interval(0, 0, minute(created_at), extract(SECOND FROM created_at))")
    keys = stream.select(
        hour.alias("hour"),
        F.explode(
            F.array(
                F.struct(F.lit("delivery").alias("kind"), F.col("link_id").alias("key")),
                F.struct(F.lit("source").alias("kind"), F.col("src").alias("key")),
            )
        ).alias("k"),
    ).select("hour", "k.kind", "k.key").where(F.col("key").isNotNull())
    counts = keys.dropDuplicates(["hour", "kind", "key"]).groupBy("hour").agg(
        F.count_if(F.col("kind") == "delivery").alias("deliveries"),
        F.count_if(F.col("kind") == "source").alias("sources"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{table}/batch={batch_id}"
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    return _run(writer, _sub(work_dir, "checkpoint"), once)


def read_hourly_link_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_upserted(spark, _sub(work_dir, "hourly"), "hour", HOURLY_SCHEMA).select(
        "hour", "deliveries", "sources"
    )


# Late deliveries and copies by ingest hour.

ARRIVAL_SCHEMA = "link_id BIGINT, hour TIMESTAMP_NTZ, late BOOLEAN, arrived BIGINT"


def late_delivery_profile(stream: DataFrame, work_dir: str, once: bool = True):
    """Keep ``work_dir/arrivals`` current: per delivery its ingest hour, whether it came more than an
    hour after its event, and how often it arrived. Each micro-batch upserts the deliveries it held."""
    table = _sub(work_dir, "arrivals")
    hour = F.expr("ingested_at - make_dt_interval(0, 0, minute(ingested_at), extract(SECOND FROM ingested_at))")
    late = F.coalesce(F.expr("ingested_at > created_at + INTERVAL 1 HOUR"), F.lit(False))
    counts = stream.groupBy("link_id", hour.alias("hour"), late.alias("late")).agg(F.count("*").alias("arrived"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    return _run(writer, _sub(work_dir, "checkpoint"), once)


def read_late_delivery_profile(spark: SparkSession, work_dir: str) -> DataFrame:
    """``(hour, late, copies)``: late deliveries, and rows beyond the first of each delivery."""
    arrivals = read_upserted(spark, _sub(work_dir, "arrivals"), "link_id", ARRIVAL_SCHEMA)
    return arrivals.groupBy("hour").agg(F.count_if("late").alias("late"), F.sum(F.col("arrived") - 1).alias("copies"))


# Weakly connected components.

LABEL_SCHEMA = "id BIGINT, label BIGINT"


def merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, label)`` after adding ``edges`` to a graph whose components are ``labels``.

    The new edges join components; the components of the small graph of their labels
    (a new vertex is its own label) say which labels merge, and into which least one.
    Only vertices of merged components change.
    """
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    known = ends.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    lab_edges = (
        edges.join(known.withColumnRenamed("id", "src").withColumnRenamed("label", "ls"), "src")
        .join(known.withColumnRenamed("id", "dst").withColumnRenamed("label", "ld"), "dst")
        .select(F.col("ls").alias("src"), F.col("ld").alias("dst"))
    )
    merged = connected_components(lab_edges, known.select(F.col("label").alias("id")))
    remap = merged.where(F.col("id") != F.col("label")).select(F.col("id").alias("old"), F.col("label").alias("new"))
    everyone = labels.unionByName(known.join(labels.select("id"), "id", "left_anti"))
    return everyone.join(remap, everyone["label"] == remap["old"], "left").select(
        "id", F.coalesce("new", "label").alias("label")
    )


def component_labels_stream(stream: DataFrame, work_dir: str, once: bool = True):
    """Maintain weakly connected component labels of all link ends in
    ``work_dir/labels``: micro-batch ``b`` merges its edges into version ``b - 1``
    (the latest complete one before it) and writes version ``b``."""
    table = _sub(work_dir, "labels")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [b for b in _batches(spark, table) if b < batch_id]
        labels = (
            spark.read.parquet(f"{table}/batch={earlier[-1]}") if earlier
            else spark.createDataFrame([], LABEL_SCHEMA)
        )
        merge_labels(labels, batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = stream.select("src", "dst").writeStream.foreachBatch(update)
    return _run(writer, _sub(work_dir, "checkpoint"), once)


def read_component_labels(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_latest(spark, _sub(work_dir, "labels"), LABEL_SCHEMA)
