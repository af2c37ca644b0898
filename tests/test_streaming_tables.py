"""Streaming reports over a table that is a folder of files, in a session far from UTC."""

from __future__ import annotations

from datetime import datetime

from sparsegraph.plans import stream_reports


def test_hours_of_a_folder_table_ignore_the_session_time_zone(spark, scratch):
    # New York skipped the hour from 02:00 to 03:00 on this day.
    times = ["2026-03-08 01:59:59.5", "2026-03-08 02:30:00", "2026-03-08 02:45:10", "2026-03-08 03:00:00"]
    rows = ", ".join(f"({i}L, {i % 2}L, 5L, timestamp_ntz'{t}', timestamp_ntz'2026-03-08 04:00:00')" for i, t in enumerate(times))
    links = spark.sql(f"SELECT * FROM VALUES {rows} AS t(link_id, src, dst, created_at, ingested_at)")
    links.repartition(3).write.parquet(f"{scratch}/links.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {r["hour"]: (r["deliveries"], r["sources"]) for r in stream_reports.stream_hourly_link_counts(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {datetime(2026, 3, 8, 1): (1, 1), datetime(2026, 3, 8, 2): (2, 2), datetime(2026, 3, 8, 3): (1, 1)}
    assert stream_reports.stream_dedup_links(spark, scratch).count() == 4
