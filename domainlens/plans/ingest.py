"""Feed ingest and hand-off jobs: the daily snapshot, shard files, the daily
profile run, and publishing the enriched table."""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.plans.enrich import ENRICHED_COLUMNS, enrich_domains
from domainlens.plans.profile import clean_profile, daily_profile, refresh_profile
from domainlens.plans.feed import latest_listing
from domainlens.sources import sinks
from domainlens.sources.feed import FEED_FIELDS, HANDOFF_COLUMNS
from domainlens.sources.keyed_table import KeyedTable
from domainlens.session import job_dir, path_exists, read_table

FEED_COLUMNS = ["feed_date"] + FEED_FIELDS
LOG = logging.getLogger(__name__)


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "domain_feed")


def newest_feed_day(feed: DataFrame) -> _dt.date:
    return feed.agg(F.max("feed_date")).first()[0]


def typed_feed(rows: DataFrame) -> DataFrame:
    """Feed rows with the declared types: text kept as given, the rank as
    an integer when it is 1 to 9 digits."""
    return rows.select(F.col("feed_date").cast("date"),
                       *[sinks.alexa_rank().alias(c) if c == "alexa_rank" else F.col(c).cast("string")
                         for c in FEED_FIELDS])


def ingest_day(feed: DataFrame, day, root: str) -> DataFrame:
    """Store feed day ``day`` under ``root`` (replacing that day only) and
    return the stored rows of that day."""
    day = _dt.date.fromisoformat(str(day))
    rows = typed_feed(feed.where(F.col("feed_date") == F.lit(day)))
    saved = sinks.write_daily_snapshot(rows, root, day)
    LOG.info("feed day %s: %d rows stored under %s", day, saved, root)
    stored = feed.sparkSession.read.parquet(root)
    return stored.where(F.col("feed_date") == F.lit(day)).select(*FEED_COLUMNS)


def daily_feed_ingest(spark: SparkSession, base: str, day: _dt.date | str | None = None,
                      root: str | None = None) -> DataFrame:
    """Ingest one feed day (default: the newest) into a date-partitioned
    snapshot folder and return that day's stored rows."""
    feed = _feed(spark, base)
    day = day or newest_feed_day(feed)
    return ingest_day(feed, day, root or job_dir(spark, "feed-snapshot"))


def feed_sized_shards(spark: SparkSession, base: str, max_rows: int = 27_000_000,
                      out: str | None = None) -> DataFrame:
    """Write the projected feed as files of at most ``max_rows`` rows and
    return ``(file_no, row_count)`` per file."""
    out = out or os.path.join(job_dir(spark, "feed-shards"), "shards")
    return sinks.write_sized_shards(_feed(spark, base).select(*HANDOFF_COLUMNS), out, max_rows)


def feed_equal_shards(spark: SparkSession, base: str, n: int = 10, out: str | None = None) -> DataFrame:
    """Cut the listing, ordered by day then domain (NULL first), into ``n``
    numbered shards written one folder per shard; returns the written rows
    with their shard."""
    out = out or os.path.join(job_dir(spark, "equal-shards"), "shards")
    rows = _feed(spark, base).select("feed_date", "domain")
    order = [F.col("feed_date").asc_nulls_first(), F.col("domain").asc_nulls_first()]
    sharded = sinks.split_equal_shards(rows, n, order)
    sharded.write.mode("overwrite").partitionBy("shard").parquet(out)
    stored = spark.read.parquet(out)
    for row in stored.groupBy("shard").count().orderBy("shard").collect():  # one row a shard
        LOG.info("shard %s: %d rows", row["shard"], row["count"])
    return stored.select(F.col("shard").cast("int"), "feed_date", "domain")


def dns_profile_clean(spark: SparkSession, base: str) -> DataFrame:
    """23-column clean DNS profile of every resolved domain."""
    return clean_profile(read_table(spark, base, "dns_answers"), read_table(spark, base, "suffix_rules"))


def dns_profile_refresh(spark: SparkSession, base: str) -> DataFrame:
    """26-column refresh DNS profile, with the current listing's name
    servers, address and country."""
    return refresh_profile(read_table(spark, base, "dns_answers"),
                           read_table(spark, base, "suffix_rules"),
                           latest_listing(_feed(spark, base)))


def dns_profile_daily(spark: SparkSession, base: str, day: _dt.date | str | None = None) -> DataFrame:
    """26-column daily DNS profile of one feed day's rows (default: the
    newest day)."""
    feed = _feed(spark, base)
    day = day or newest_feed_day(feed)
    rows = feed.where(F.col("feed_date") == F.lit(_dt.date.fromisoformat(str(day))))
    return daily_profile(read_table(spark, base, "dns_answers"),
                         read_table(spark, base, "suffix_rules"), rows)


def _last_step(spark: SparkSession, root: str, day: _dt.date) -> str | None:
    """The step that the day's runs finished last."""
    path = os.path.join(root, "journal")
    if not path_exists(spark, path):
        return None
    steps = spark.read.schema("feed_date date, step string, number long").parquet(path)
    return steps.where(F.col("feed_date") == F.lit(day)).agg(F.max_by("step", "number")).first()[0]


def _record_step(spark: SparkSession, root: str, day: _dt.date, step: str) -> None:
    path = os.path.join(root, "journal")
    number = spark.read.parquet(path).count() if path_exists(spark, path) else 0
    spark.createDataFrame([(day, step, number)], "feed_date date, step string, number long").coalesce(1).write.mode("append").parquet(path)


def daily_update(spark: SparkSession, base: str, day: _dt.date | str | None = None,
                 root: str | None = None) -> DataFrame:
    """Ingest one feed day and, only once that succeeded, build the daily
    profile from the stored day and write it next to the snapshot.

    A journal under ``root`` records each finished step.  If the last run of the day
    stopped after its ingest, this one starts with the profile; otherwise it does both."""
    root = root or job_dir(spark, "daily-update")
    feed = _feed(spark, base)
    day = _dt.date.fromisoformat(str(day or newest_feed_day(feed)))
    if _last_step(spark, root, day) == "ingest":
        LOG.info("feed day %s: already ingested, going on with its profile", day)
        stored = spark.read.parquet(os.path.join(root, "feed")).where(F.col("feed_date") == F.lit(day)).select(*FEED_COLUMNS)
    else:
        stored = ingest_day(feed, day, os.path.join(root, "feed"))
        _record_step(spark, root, day, "ingest")
    profile = daily_profile(read_table(spark, base, "dns_answers"),
                            read_table(spark, base, "suffix_rules"), stored)
    out = os.path.join(root, "dns_profile", f"feed_date={day.isoformat()}")
    profile.write.mode("overwrite").parquet(out)
    _record_step(spark, root, day, "profile")
    return spark.read.parquet(out)


def publish_serving_table(spark: SparkSession, base: str, url: str | None = None,
                          table: str = "domains_enriched", properties: dict | None = None,
                          out: str | None = None) -> DataFrame:
    """Replace the serving table with the enriched table and report the rows
    loaded.  With a JDBC ``url`` the rows go to that database table;
    otherwise to a keyed Parquet table (see :mod:`domainlens.plans.serving`)."""
    enriched = enrich_domains(spark, base).select(*ENRICHED_COLUMNS)
    if url:
        loaded = sinks.publish_jdbc(enriched, url, table, properties or {})
    else:
        served = KeyedTable(spark, out or os.path.join(job_dir(spark, "serving"), table), "domain")
        served.replace(enriched)
        loaded = sum(served.version().rows.values())
    return spark.createDataFrame([(table, loaded)], "table_name string, loaded_rows long")
