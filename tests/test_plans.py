"""Physical-plan properties that matter at scale: no nested-loop joins, no
Python in the flagship's hot path, no single-partition windows, and scans
that read only the columns and rows a job needs."""

from __future__ import annotations

import re

from domainlens.plans import enrich, feed, ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan_shape(spark, sf001):
    plan = _plan(enrich.enrich_domains(spark, sf001))
    assert "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "InPandas" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(feed.load_counts(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<feed_date:date>" for s in schemas)


def test_day_filter_reaches_the_scan(spark, sf001):
    import datetime as dt
    from pyspark.sql import functions as F
    rows = spark.read.parquet(f"{sf001}/domain_feed.parquet").where(
        F.col("feed_date") == F.lit(dt.date(2026, 9, 1)))
    plan = _plan(ingest.typed_feed(rows))
    assert re.search(r"PushedFilters: \[[^\]]*feed_date", plan)


def test_feed_aggregations_combine_map_side(spark, sf001):
    plan = _plan(feed.shared_address_clusters(spark, sf001))
    assert plan.count("HashAggregate") >= 4 or "partial_" in plan
