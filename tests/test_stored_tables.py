"""Tables that grow by appends and merges: nothing is lost, nothing doubled."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from domainlens.operators.components import link_components
from domainlens.plans import feed
from domainlens.session import read_table
from domainlens.sources.live import fetch_live
from domainlens.streaming import jobs as stream_jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("table, batch", [("listing", feed.latest_listing), ("history", feed.listing_history)])
def test_deliveries_merge_in_any_order(spark, sf001, scratch, table, batch):
    rows = read_table(spark, sf001, "domain_feed")
    days = [r[0] for r in rows.select("feed_date").distinct().orderBy("feed_date").limit(3).collect()]
    parts = [(F.col("feed_date") == d) & ((F.xxhash64("domain") % 5 == 0) == late) for d in days for late in (False, True)]
    for k in (4, 1, 0, 3, 5, 2, 0, 3):  # late rows of a day come before or after the rest; two deliveries come again
        got = feed.store_deliveries(rows.where(parts[k]).withColumn("delivery", F.lit(k)), scratch, table)
    assert _rows(got) == _rows(batch(rows.where(F.col("feed_date").isin(days))))


def test_a_stop_between_log_and_table_loses_nothing(spark, scratch, monkeypatch):
    """Made-up listings; the second run stops after it has logged its delivery."""
    row = lambda name, day: spark.sql(f"select '{name}' delivery, date'2026-09-0{day}' feed_date, '{name}.com' domain, "
                                      + ", ".join(f"'x' {c}" for c in feed.LISTING_COLUMNS if c != "domain"))
    feed.store_deliveries(row("a", 1), scratch, "listing")
    with monkeypatch.context() as m:
        m.setattr(feed.KeyedTable, "merge", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            feed.store_deliveries(row("b", 2), scratch, "listing")
    got = feed.store_deliveries(row("b", 2), scratch, "listing")
    assert [(r["name"], r["listings"]) for r in got.orderBy("name").collect()] == [("a.com", 1), ("b.com", 1)]


def test_fetch_ids_differ_between_runs(spark):
    names = spark.range(20).select(F.col("id").cast("string").alias("domain"))
    runs = [fetch_live(names, lambda d: ("u", 200, d), 1e6, 2) for _ in range(2)]
    ids = [r["fetch_id"] for run in runs for r in run.select("fetch_id").collect()]
    assert len(set(ids)) == 40


def test_new_files_are_read(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    for k in (1, 2):
        spark.range(k).withColumn("day", F.lit("a")).write.mode("append").partitionBy("day").parquet(path)
        assert read_table(spark, scratch, "t").count() == (1, 3)[k - 1]


def test_stream_reads_one_file_and_a_folder_of_parts(spark, sf001, scratch):
    rows = read_table(spark, sf001, "domain_feed")
    rows.repartition(3).write.parquet(os.path.join(scratch, "domain_feed.parquet"))
    assert _rows(stream_jobs.feed_stream_daily_counts(spark, scratch)) == _rows(
        stream_jobs.feed_stream_daily_counts(spark, sf001))


def test_components_of_a_long_chain(spark, caplog):
    chain = spark.range(1, 1001).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") - 1).alias("b"))
    found = link_components(chain)
    assert found.count() == 1001 and found.select("component").distinct().count() == 1
