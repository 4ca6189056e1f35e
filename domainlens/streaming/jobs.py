"""Streaming jobs over arriving feed files, DNS answers and crawl results.

Each job is ``(spark, base, work=None)``: it streams the table files under
``base`` into result tables under ``work`` (a new folder under the shared
checkpoint root by default), runs until everything that has arrived is
processed, and returns the current result.  Calling it again with the same
``work`` resumes from the checkpoint, so a restart neither loses nor
double-counts rows.

No watermark drops late rows: a feed row 20 days late, or a DNS answer
recorded weeks before it arrived, still counts toward its own day or hour.
The price is state that grows with the number of distinct keys (names,
lookups); on a cluster, run these with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.functions.names import normalize_name, usable_name
from domainlens.operators import dns
from domainlens.operators.lookups import threat_lookup
from domainlens.operators.web import parked_class
from domainlens.session import job_dir, read_table
from domainlens.streaming import runner


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return work or job_dir(spark, name)


def feed_stream_daily_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Rows and distinct usable names per feed day, kept up to date as feed
    files arrive.  Two stateful queries: a per-day row count, and a per-day
    count after dropping repeated (day, name) pairs."""
    work = _work(spark, work, "feed-daily-counts")
    feed = runner.stream_table(spark, base, "domain_feed")
    rows = feed.groupBy("feed_date").agg(F.count(F.lit(1)).alias("row_count"))
    names = (feed.withColumn("name", normalize_name("domain")).where(usable_name("name"))
             .dropDuplicates(["feed_date", "name"])
             .groupBy("feed_date").agg(F.count(F.lit(1)).alias("names")))
    runner.run(rows, work, "day_rows")
    runner.run(names, work, "day_names")
    r = runner.current_rows(spark, work, "day_rows", ["feed_date"], ["feed_date", "row_count"])
    n = runner.current_rows(spark, work, "day_names", ["feed_date"], ["feed_date", "names"])
    return (r.join(n, "feed_date", "left")
            .select("feed_date", "row_count", F.coalesce("names", F.lit(0)).cast("long").alias("names")))


def feed_stream_first_listing(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """One row per name: its first listing day (an earlier day arriving
    late still wins) and its number of listings."""
    work = _work(spark, work, "feed-first-listing")
    feed = runner.stream_table(spark, base, "domain_feed")
    first = (feed.withColumn("name", normalize_name("domain")).where(usable_name("name"))
             .groupBy("name").agg(F.min("feed_date").alias("first_seen"),
                                  F.count(F.lit(1)).alias("listings")))
    runner.run(first, work, "first_listing")
    return runner.current_rows(spark, work, "first_listing", ["name"],
                               ["name", "first_seen", "listings"])


def feed_stream_threat_alerts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Streamed listings whose name is on the phishing or malware lookup:
    a stream-static join against the lookups built from the threat lists."""
    work = _work(spark, work, "feed-threat-alerts")
    rules = read_table(spark, base, "suffix_rules")
    threats = read_table(spark, base, "threat_hosts")
    lookup = (threat_lookup(threats, rules, "phishing", "f").select(
        F.col("domain").alias("name"), F.lit("phishing").alias("list_name"))
        .unionByName(threat_lookup(threats, rules, "malware", "f").select(
            F.col("domain").alias("name"), F.lit("malware").alias("list_name"))))
    feed = runner.stream_table(spark, base, "domain_feed")
    alerts = (feed.select("feed_date", "domain", normalize_name("domain").alias("name"))
              .join(lookup, "name").select("feed_date", "domain", "name", "list_name"))
    runner.run(alerts, work, "alerts", mode="append")
    return runner.appended_rows(spark, work, "alerts", ["feed_date", "domain", "name", "list_name"])


def dns_stream_failure_windows(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Lookups and failed lookups per hour of ``resolved_at`` and record
    type.  A lookup is a distinct (name, type, time); it failed when none of
    its rows is ok.  Two deduplicating queries count all lookups and the
    successful ones; failures are the difference."""
    work = _work(spark, work, "dns-failure-windows")
    answers = runner.stream_table(spark, base, "dns_answers")
    # Plain subtraction: date_trunc would pass through the session's time zone.
    hour = F.expr("resolved_at - make_dt_interval(0, 0, minute(resolved_at), extract(second from resolved_at))"
                  ).alias("window_start")
    key = ["qname", "rtype", "resolved_at"]
    alls = (answers.dropDuplicates(key).groupBy(hour, "rtype")
            .agg(F.count(F.lit(1)).alias("lookups")))
    oks = (answers.where(F.col("status") == "ok").dropDuplicates(key).groupBy(hour, "rtype")
           .agg(F.count(F.lit(1)).alias("ok_lookups")))
    runner.run(alls, work, "lookups")
    runner.run(oks, work, "ok_lookups")
    k = ["window_start", "rtype"]
    a = runner.current_rows(spark, work, "lookups", k, k + ["lookups"])
    o = runner.current_rows(spark, work, "ok_lookups", k, k + ["ok_lookups"])
    return (a.join(o, k, "left")
            .select("window_start", "rtype", "lookups",
                    (F.col("lookups") - F.coalesce("ok_lookups", F.lit(0))).cast("long").alias("failed")))


def crawl_stream_parked_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Successful fetches per day and parking class."""
    work = _work(spark, work, "crawl-parked-counts")
    pages = runner.stream_table(spark, base, "http_responses")
    counts = (pages.where(F.col("error_kind").isNull())
              .groupBy(F.to_date("fetched_at").alias("fetch_date"), parked_class().alias("parked"))
              .agg(F.count(F.lit(1)).alias("pages")))
    runner.run(counts, work, "parked_counts")
    k = ["fetch_date", "parked"]
    return runner.current_rows(spark, work, "parked_counts", k, k + ["pages"])


def dns_stream_latest_state(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Current answer set per name and record type, kept up to date as
    answers stream in.  The stream upserts one aggregate per recorded lookup
    (name, type, time); the current table takes the newest lookup of each
    name and type, so a stale answer arriving last never replaces a newer
    one, and rows of one lookup split across files are merged."""
    work = _work(spark, work, "dns-latest-state")
    answers = runner.stream_table(spark, base, "dns_answers")
    runner.run(dns.lookup_instances(answers), work, "lookup_instances")
    k = ["qname", "rtype", "resolved_at"]
    instances = runner.current_rows(spark, work, "lookup_instances", k, k + ["ok", "recs"])
    return dns.latest_of_instances(instances)
