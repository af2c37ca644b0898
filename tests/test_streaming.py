"""Streaming jobs: copies across micro-batches, restarts from a checkpoint."""

from __future__ import annotations

import os

from conftest import rows
from pyspark.sql import functions as F

from sparsegraph.operators.components import connected_components
from sparsegraph.streaming import link_stream


def land(spark, links, folder, part_of):
    """Write links into arrival-ordered files, one per value of ``part_of``."""
    keys = sorted(r[0] for r in links.select(part_of.alias("k")).distinct().collect())
    for n, k in enumerate(keys):
        links.where(part_of == k).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{n:04d}"))
    return keys


def stream_over(spark, folder):
    return link_stream.open_link_stream(spark, folder + "/*", files_per_batch=1)


def landed_links(spark, small_dir, scratch):
    links = spark.read.parquet(os.path.join(small_dir, "links.parquet"))
    # Re-deliver some rows again in a later file, as late copies.
    copies = links.where(F.col("link_id") % 7 == 0)
    day = F.dayofmonth("ingested_at")
    land(spark, links.unionByName(copies.withColumn("ingested_at", F.col("ingested_at"))), os.path.join(scratch, "s"), day)
    return links


def test_dedup_and_degrees_exactly_once(spark, small_dir, scratch):
    links = landed_links(spark, small_dir, scratch)
    work = os.path.join(scratch, "w")
    link_stream.dedup_links(stream_over(spark, os.path.join(scratch, "s")), work)
    got = link_stream.read_dedup_links(spark, work)
    assert got.count() == links.select("link_id").distinct().count()
    assert got.select("link_id").distinct().count() == got.count()

    work2 = os.path.join(scratch, "w2")
    link_stream.out_degree_upsert(stream_over(spark, os.path.join(scratch, "s")), work2)
    want = (links.dropDuplicates(["link_id"]).where("src is not null")
            .groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree")))
    assert sorted(rows(link_stream.read_out_degrees(spark, work2))) == sorted(rows(want))


def test_restart_from_checkpoint(spark, small_dir, scratch):
    links = spark.read.parquet(os.path.join(small_dir, "links.parquet"))
    day = F.dayofmonth("ingested_at")
    first = links.where(day <= 10)
    folder = os.path.join(scratch, "s")
    land(spark, first, folder, day)
    work = os.path.join(scratch, "w")
    link_stream.degree_distribution_stream(stream_over(spark, folder), work)
    # More files arrive, including copies of deliveries already counted.
    later = links.where(day > 10).unionByName(first.where(F.col("link_id") % 5 == 0))
    for n, k in enumerate(sorted(r[0] for r in later.select(day.alias("k")).distinct().collect())):
        later.where(day == k).coalesce(1).write.parquet(os.path.join(folder, f"9{n:03d}"))
    link_stream.degree_distribution_stream(stream_over(spark, folder), work)
    per_src = links.dropDuplicates(["link_id"]).where("src is not null").groupBy("src").count()
    want = per_src.groupBy(F.col("count").alias("degree")).agg(F.count("*").alias("num_nodes"))
    assert sorted(rows(link_stream.read_degree_distribution(spark, work))) == sorted(rows(want))


def test_hourly_counts_and_labels(spark, small_dir, scratch):
    links = landed_links(spark, small_dir, scratch)
    folder = os.path.join(scratch, "s")
    work = os.path.join(scratch, "h")
    link_stream.hourly_link_counts(stream_over(spark, folder), work)
    hour = F.date_trunc("hour", "created_at").cast("timestamp_ntz")
    want = links.groupBy(hour.alias("hour")).agg(
        F.countDistinct("link_id").alias("deliveries"), F.countDistinct("src").alias("sources")
    )
    assert sorted(rows(link_stream.read_hourly_link_counts(spark, work))) == sorted(rows(want))

    work = os.path.join(scratch, "c")
    link_stream.component_labels_stream(stream_over(spark, folder), work)
    batch = connected_components(links.select("src", "dst").where("src is not null and dst is not null"))
    assert sorted(rows(link_stream.read_component_labels(spark, work))) == sorted(rows(batch))
