"""Jobs over the listing feed: normalization, current listing, day diffs,
change history, counts and address concentration.

The feed is the largest table, so every job here is a scan with pushed
projections followed by hash aggregations that combine map-side; no job
collects a name's or an address's rows into one group.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domainlens.functions.ipv4 import ipv4_to_int as ipv4_value
from domainlens.functions.names import host_of_entry, last_label, normalize_name, usable_name
from domainlens.operators.joins import nulls_last_key
from domainlens.operators.suffix import split_hosts
from domainlens.session import job_dir, materialize, read_table
from domainlens.sources.deliveries import DELIVERY, DeliveryLog
from domainlens.sources.keyed_table import KeyedTable

LOG = logging.getLogger(__name__)
LISTING_COLUMNS = ["ns", "ip", "country_dm", "web_server", "email", "alexa_rank", "phone", "domain"]


def feed_names(feed: DataFrame) -> DataFrame:
    """Feed rows with their lookup ``name``; rows without a usable name are
    dropped."""
    return feed.withColumn("name", normalize_name("domain")).where(usable_name("name"))


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "domain_feed")


def normalize_feed_domains(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw domain with its lookup name."""
    return (_feed(spark, base).select(F.col("domain").alias("raw_domain"))
            .where(F.col("raw_domain").isNotNull()).distinct()
            .select("raw_domain", normalize_name("raw_domain").alias("name")))


def _distinct_names(spark: SparkSession, base: str) -> DataFrame:
    return feed_names(_feed(spark, base)).select("name").distinct()


def public_suffix_split(spark: SparkSession, base: str) -> DataFrame:
    """Public suffix and registered domain of every listed name; '' for
    both when no rule matches."""
    names = _distinct_names(spark, base)
    parts = split_hosts(names, "name", read_table(spark, base, "suffix_rules"))
    return (names.join(parts.withColumnRenamed("host", "name"), "name", "left")
            .select("name", F.coalesce("suffix", F.lit("")).alias("suffix"),
                    F.coalesce("registered_domain", F.lit("")).alias("registered_domain")))


def last_label_suffix(spark: SparkSession, base: str) -> DataFrame:
    """Last label of each listed name's public suffix ('' when none)."""
    return (public_suffix_split(spark, base)
            .select("name", last_label("suffix").alias("suffix")))


def ipv4_to_int(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct address text of the feed with its integer value."""
    return (_feed(spark, base).select("ip").where(F.col("ip").isNotNull()).distinct()
            .select("ip", ipv4_value("ip").alias("ip_int")))


def _latest_of(rows: DataFrame) -> DataFrame:
    """One row per name from rows or earlier results that carry ``first_seen``,
    ``last_seen`` and ``listings``; combining results gives the same as
    combining all their rows at once."""
    key = F.struct((-F.unix_date("last_seen")).alias("newest"),
                   nulls_last_key(*LISTING_COLUMNS).alias("values"))
    return (rows.groupBy("name")
            .agg(F.min_by(F.struct(*LISTING_COLUMNS), key).alias("v"),
                 F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"),
                 F.sum("listings").alias("listings"))
            .select("name", "v.domain", "v.ns", "v.ip", "v.country_dm", "v.web_server",
                    "v.email", "v.alexa_rank", "v.phone", "first_seen", "last_seen", "listings"))


def latest_listing(feed: DataFrame) -> DataFrame:
    """Current listing per name: the row of its latest feed day (ties go to
    the smallest values, NULLs last), with first and last day and the
    number of listings.  Equivalent to upserting the days in any order."""
    day = F.col("feed_date")
    return _latest_of(feed_names(feed).select("name", *LISTING_COLUMNS, day.alias("first_seen"), day.alias("last_seen"),
                                              F.lit(1).cast("long").alias("listings")))


def _days_of(rows: DataFrame) -> DataFrame:
    """``name`` and its ``days`` in order, each with the smallest (ns, ip) of
    its rows; a name has one entry per feed day at most."""
    daily = (rows.groupBy("name", "feed_date").agg(F.min_by(F.struct("ns", "ip"), nulls_last_key("ns", "ip")).alias("v"))
             .select("name", F.struct("feed_date", "v.ns", "v.ip").alias("day")))
    return daily.groupBy("name").agg(F.array_sort(F.collect_list("day")).alias("days"))


def _periods(state: DataFrame) -> DataFrame:
    """The change history that the ``days`` of each name tell, row by row."""
    last = lambda i: F.get("days", i - 1)
    starts = state.select("name", F.filter("days", lambda d, i: (i == 0) | ~(
        last(i)["ns"].eqNullSafe(d["ns"]) & last(i)["ip"].eqNullSafe(d["ip"]))).alias("starts"))
    one = starts.select("name", "starts", F.posexplode("starts").alias("at", "s"))
    until = F.get("starts", F.col("at") + 1)["feed_date"]
    return one.select("name", F.col("s.feed_date").alias("valid_from"), until.alias("valid_to"), "s.ns", "s.ip",
                      until.isNull().alias("is_current"))


def store_deliveries(rows: DataFrame, root: str, table: str) -> DataFrame:
    """Store the feed rows of new deliveries (``delivery`` holds their ids) under
    ``root`` and bring the stored ``table`` ('listing' or 'history') up to date;
    returns it.

    Deliveries may come in any order.  Late rows come as a delivery of their own and
    add to their day; a delivery that comes again changes nothing.  The table notes
    how much of the log it has taken in, so a run that stops anywhere, also between
    the log and the table, is completed by the next one.  Only the buckets of names
    in new deliveries are written anew, and old rows are not read again."""
    log = DeliveryLog(rows.sparkSession, os.path.join(root, "deliveries"))
    log.append(rows.where(F.col("feed_date").isNotNull()).select(DELIVERY, "feed_date", *LISTING_COLUMNS))
    stored = KeyedTable(rows.sparkSession, os.path.join(root, table), "name")
    now, newest = stored.version(), log.last_run()
    if now is None or now.mark < newest:
        fresh = log.read(", ".join(["feed_date date", *(f"{c} string" for c in LISTING_COLUMNS)]), after=now.mark if now else 0)
        new = latest_listing(fresh) if table == "listing" else _days_of(feed_names(fresh))
        if now is None:
            stored.replace(new, mark=newest)
        else:
            new = materialize(new)
            old = stored.lookup(new, "name").select(*new.columns)
            if table == "listing":
                stored.merge(_latest_of(old.union(new)), mark=newest)
            else:
                both = old.union(new).select("name", F.explode("days").alias("d")).select("name", "d.*")
                stored.merge(_days_of(both), mark=newest)
    return stored.read() if table == "listing" else _periods(stored.read())


def _by_day(feed: DataFrame) -> DataFrame:
    """The feed with each day as a delivery."""
    return feed.withColumn(DELIVERY, F.col("feed_date").cast("string"))


def feed_latest_listing(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stored current listing after merging every feed day of ``base``."""
    return store_deliveries(_by_day(_feed(spark, base)), root or job_dir(spark, "listing"), "listing")


def _two_latest_days(feed: DataFrame):
    row = (feed.select("feed_date").distinct()
           .orderBy(F.col("feed_date").desc()).limit(2).collect())
    days = [r["feed_date"] for r in row]
    return (days[1] if len(days) > 1 else days[0]), days[0]


def day_diff(feed: DataFrame, d1, d2) -> DataFrame:
    """Names added on ``d2``, removed since ``d1``, or listed on both with a
    different set of (ns, ip) pairs (NULL being a value)."""
    d1, d2 = F.lit(d1).cast("date"), F.lit(d2).cast("date")
    rows = feed_names(feed.where(F.col("feed_date").isin(d1, d2)))
    pairs = (rows.select("name", "ns", "ip", (F.col("feed_date") == d1).alias("on1"),
                         (F.col("feed_date") == d2).alias("on2"))
             .groupBy("name", "ns", "ip")
             .agg(F.bool_or("on1").alias("on1"), F.bool_or("on2").alias("on2")))
    per_name = (pairs.groupBy("name")
                .agg(F.bool_or("on1").alias("on1"), F.bool_or("on2").alias("on2"),
                     F.bool_or(F.col("on1") != F.col("on2")).alias("differs")))
    change = (F.when(~F.col("on1"), F.lit("added"))
              .when(~F.col("on2"), F.lit("removed"))
              .when(F.col("differs"), F.lit("changed")))
    return per_name.select("name", change.alias("change")).where(F.col("change").isNotNull())


def feed_day_diff(spark: SparkSession, base: str, d1: _dt.date | str | None = None,
                  d2: _dt.date | str | None = None) -> DataFrame:
    """Compare two feed days (default: the two newest)."""
    feed = _feed(spark, base)
    if d1 is None or d2 is None:
        d1, d2 = _two_latest_days(feed)
    return day_diff(feed, d1, d2)


def listing_history(feed: DataFrame) -> DataFrame:
    """One row per unchanged period of each name's (ns, ip) value: the
    smallest pair of the day, NULLs last.  A window per name walks its
    listing days; a name has at most one row per feed day, so windows stay
    small whatever the feed's size."""
    daily = (feed_names(feed)
             .groupBy("name", "feed_date")
             .agg(F.min_by(F.struct("ns", "ip"), nulls_last_key("ns", "ip")).alias("v"))
             .select("name", "feed_date", "v.ns", "v.ip"))
    w = Window.partitionBy("name").orderBy("feed_date")
    same = (F.lag("ns").over(w).eqNullSafe(F.col("ns"))
            & F.lag("ip").over(w).eqNullSafe(F.col("ip")))
    starts = (daily.withColumn("is_start", F.lag("feed_date").over(w).isNull() | ~same)
              .where("is_start"))
    w2 = Window.partitionBy("name").orderBy("feed_date")
    return (starts.select("name", F.col("feed_date").alias("valid_from"),
                          F.lead("feed_date").over(w2).alias("valid_to"), "ns", "ip")
            .withColumn("is_current", F.col("valid_to").isNull()))


def feed_listing_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stored change history of every name's name servers and address, after
    merging every feed day of ``base``."""
    return store_deliveries(_by_day(_feed(spark, base)), root or job_dir(spark, "listing-history"), "history")


def new_domains_by_tld_day(spark: SparkSession, base: str) -> DataFrame:
    """Names per first-listing day and last label."""
    first = (feed_names(_feed(spark, base)).groupBy("name")
             .agg(F.min("feed_date").alias("feed_date")))
    return (first.groupBy("feed_date", last_label("name").alias("tld"))
            .agg(F.count(F.lit(1)).alias("new_names")))


def load_counts(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows per feed day."""
    return _feed(spark, base).groupBy("feed_date").agg(F.count(F.lit(1)).alias("row_count"))


def shared_address_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Addresses carried by at least two distinct names, with row counts and
    first/last day.  Distinct names per address are counted by a two-level
    aggregation (address, name) then address, so the parking address that
    holds a tenth of all rows is pre-combined on every mapper."""
    rows = (feed_names(_feed(spark, base)).where(F.col("ip").isNotNull())
            .select("name", "feed_date", F.trim("ip").alias("ip")))
    per_pair = (rows.groupBy("ip", "name")
                .agg(F.count(F.lit(1)).alias("n"), F.min("feed_date").alias("lo"),
                     F.max("feed_date").alias("hi")))
    return (per_pair.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("names"), F.sum("n").alias("row_count"),
                 F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"))
            .where(F.col("names") >= 2))


def resolution_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per feed day: distinct names, and how many have DNS answers and
    home-page fetches."""
    names = feed_names(_feed(spark, base)).select("feed_date", "name").distinct()
    resolved = (read_table(spark, base, "dns_answers").where(F.col("rtype") == "NS")
                .select(F.col("qname").alias("name")).distinct()
                .withColumn("is_resolved", F.lit(True)))
    crawled = (read_table(spark, base, "http_responses").select(F.col("domain").alias("name"))
               .distinct().withColumn("is_crawled", F.lit(True)))
    df = names.join(resolved, "name", "left").join(crawled, "name", "left")
    return (df.groupBy("feed_date")
            .agg(F.count(F.lit(1)).alias("names"),
                 F.count_if(F.coalesce("is_resolved", F.lit(False))).alias("resolved"),
                 F.count_if(F.coalesce("is_crawled", F.lit(False))).alias("crawled")))


def quarantine(feed: DataFrame) -> DataFrame:
    """Every feed row with its name, whether it passes, and why not."""
    name = normalize_name("domain")
    reason = (F.when(F.col("domain").isNull(), F.lit("null_domain"))
              .when(name == "", F.lit("empty_name")))
    return feed.select("feed_date", "domain", name.alias("name"),
                       reason.isNull().alias("passed"), reason.alias("reason"))


def feed_row_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the usable feed rows to ``<out>/passed`` and the others, with their
    reason, to ``<out>/quarantined``; log the rows per reason and return all."""
    out = out or job_dir(spark, "feed-validation")
    checked = quarantine(_feed(spark, base))
    checked.where("passed").write.mode("overwrite").parquet(os.path.join(out, "passed"))
    checked.where("not passed").write.mode("overwrite").parquet(os.path.join(out, "quarantined"))
    rejected = spark.read.parquet(os.path.join(out, "quarantined"))
    for row in rejected.groupBy("reason").count().collect():  # one row a reason
        LOG.info("feed rows quarantined as %s: %d", row["reason"], row["count"])
    return spark.read.parquet(os.path.join(out, "passed")).unionByName(rejected)


def approx_distinct_names_by_tld(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct names per last label (HyperLogLog++, about 1%
    standard error, one pass with map-side combining)."""
    return (feed_names(_feed(spark, base))
            .groupBy(last_label("name").alias("tld"))
            .agg(F.approx_count_distinct("name", rsd=0.01).alias("names_estimate")))


def approx_top_addresses(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` addresses carrying most feed rows.  Counts per address are
    partial-aggregated on every mapper, so even an address on a third of
    the rows costs one small row per task; the top-k is a bounded
    take-ordered, not a sort of all addresses."""
    counts = (_feed(spark, base).where(F.col("ip").isNotNull())
              .groupBy("ip").agg(F.count(F.lit(1)).alias("rows_estimate")))
    return counts.orderBy(F.col("rows_estimate").desc(), F.col("ip")).limit(k)


def contact_portfolios(spark: SparkSession, base: str) -> DataFrame:
    """Per contact address of the feed: how many different names it lists, how
    many of them a threat list names as hosts, and the first and last day.  Names
    are counted per contact and name first, so a contact of very many listings (a
    privacy service) is spread over all tasks."""
    contact = F.lower(F.trim("email"))
    names = (read_table(spark, base, "domain_feed")
             .select(contact.alias("contact"), normalize_name("domain").alias("name"), "feed_date")
             .where((F.col("contact") != "") & (F.col("name") != ""))
             .groupBy("contact", "name").agg(F.min("feed_date").alias("first"), F.max("feed_date").alias("last")))
    threats = (read_table(spark, base, "threat_hosts").select(host_of_entry("full_domain").alias("name")).distinct()
               .withColumn("listed", F.lit(True)))
    return (names.join(threats, "name", "left").groupBy("contact")
            .agg(F.count(F.lit(1)).alias("domains"), F.count("listed").alias("threat_domains"),
                 F.min("first").cast("date").alias("first_listed"), F.max("last").cast("date").alias("last_listed")))
