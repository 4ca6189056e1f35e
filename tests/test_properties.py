"""Jobs without a plain-SQL statement, checked against brute-force versions,
their stated laws, or exact round trips."""

from __future__ import annotations

import datetime as dt
import functools
import math
import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from domainlens.operators import joins, suffix
from domainlens.plans import ages, feed, ingest, lookups
from domainlens.streaming import jobs as stream_jobs


def _pdf(spark, base, name):
    return spark.read.parquet(os.path.join(base, f"{name}.parquet")).toPandas()


def _norm(s: pd.Series) -> pd.Series:
    return s.str.replace(r"\.+$", "", regex=True).str.replace(r"[^a-zA-Z0-9.\-]", "", regex=True).str.lower()


def test_approx_distinct_within_bounds(spark, sf001):
    f = _pdf(spark, sf001, "domain_feed")
    names = _norm(f["domain"].dropna())
    names = names[names != ""]
    exact = names.groupby(names.str.split(".").str[-1]).nunique().to_dict()
    got = {r["tld"]: r["names_estimate"] for r in feed.approx_distinct_names_by_tld(spark, sf001).collect()}
    assert set(got) == set(exact)
    for tld, n in exact.items():
        assert abs(got[tld] - n) <= (2 if n < 100 else 0.03 * n), tld


def test_approx_top_addresses_laws(spark, sf001):
    f = _pdf(spark, sf001, "domain_feed")
    counts = f["ip"].dropna().value_counts()
    total = int(counts.sum())
    got = {r["ip"]: r["rows_estimate"] for r in feed.approx_top_addresses(spark, sf001).collect()}
    assert len(got) <= 20
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.005 * total
    kth = counts.sort_values(ascending=False).iloc[min(19, len(counts) - 1)]
    for ip, c in counts.items():
        if c > kth + 0.01 * total:
            assert ip in got


def test_approx_age_quantiles_rank_law(spark, sf001):
    cd = _pdf(spark, sf001, "creation_dates").dropna(subset=["create_date"])
    first = cd.groupby("domain")["create_date"].min()
    as_of = dt.date(2026, 12, 1)
    age = sorted((as_of - t.date()).days for t in first)
    n = len(age)
    for r in ages.approx_age_quantiles(spark, sf001, as_of=as_of).collect():
        below = sum(1 for v in age if v < r["age_days"])
        at_most = sum(1 for v in age if v <= r["age_days"])
        target = r["q"] * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n


@pytest.mark.parametrize("join", [joins.join_asn_range, joins.join_ranges_by_block])
def test_range_join_equals_plain_join(spark, join):
    rnd = random.Random(7)
    ranges = []
    for i in range(60):
        lo = rnd.randrange(0, 1 << 20)
        ranges.append((lo, lo + rnd.randrange(0, 1 << 17), f"isp{i}", None))
    ranges += [ranges[3], (5, 2, "backwards", None), (0, (1 << 32) - 1, "all", None)]
    ips = [(rnd.randrange(0, 1 << 20),) for _ in range(400)] + [(None,), (None,), (0,), (65535,), (65536,), ((1 << 32) - 1,)]
    asn = spark.createDataFrame(ranges, "start_int long, end_int long, isp string, isp_country string")
    df = spark.createDataFrame(ips, "ip_int long")
    got = sorted((r["ip_int"] if r["ip_int"] is not None else -1, r["isp"] or "")
                 for r in join(df, asn).collect())
    want = []
    for (ip,) in ips:
        hits = [isp for lo, hi, isp, _ in ranges if ip is not None and lo <= ip <= hi]
        want += [(ip if ip is not None else -1, h) for h in hits] or [(ip if ip is not None else -1, "")]
    assert got == sorted(want)


def test_aligned_blocks_cover_each_range_once(spark):
    ranges = [(0, (1 << 32) - 1), (5, 5), (3, 12), (0, 7), (1, (1 << 32) - 2), (9, 4)]
    found = joins.aligned_blocks(spark.createDataFrame(ranges, "start_int long, end_int long")).collect()
    for lo, hi in ranges:
        parts = sorted((r["_block"] << r["_level"], (r["_block"] + 1) << r["_level"]) for r in found if (r[0], r[1]) == (lo, hi))
        assert len(parts) <= 62 and (lo <= hi) == bool(parts)
        if parts:
            assert (parts[0][0], parts[-1][1]) == (lo, hi + 1) and all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
    assert sum((r[0], r[1]) == ranges[0] for r in found) == 1


def test_sized_shards_laws(spark, sf001, scratch):
    n = spark.read.parquet(os.path.join(sf001, "domain_feed.parquet")).count()
    m = 1000
    files = ingest.feed_sized_shards(spark, sf001, max_rows=m, out=os.path.join(scratch, "s")).collect()
    counts = [r["row_count"] for r in sorted(files, key=lambda r: r["file_no"])]
    assert [r["file_no"] for r in sorted(files, key=lambda r: r["file_no"])] == list(range(1, len(counts) + 1))
    assert all(1 <= c <= m for c in counts) and sum(counts) == n
    assert len(counts) >= math.ceil(n / m)
    written = spark.read.parquet(os.path.join(scratch, "s"))
    assert written.columns == ["domain", "ns", "ip", "country_dm"]


def test_equal_shards_laws(spark, sf001, scratch):
    rows = ingest.feed_equal_shards(spark, sf001, out=os.path.join(scratch, "e")).toPandas()
    n = len(rows)
    s = n // 10
    sizes = rows["shard"].value_counts().sort_index()
    assert list(sizes.index) == list(range(1, 11))
    assert all(sizes.loc[k] == s for k in range(1, 10)) and sizes.loc[10] == n - 9 * s
    key = rows.assign(d=rows["domain"].fillna("")).sort_values(["shard"])
    last = None
    for k in range(1, 11):
        part = key[key["shard"] == k]
        lo = (part["feed_date"].min(), )
        if last is not None:
            assert lo >= (last,)
        last = part["feed_date"].max()


def test_daily_ingest_replaces_only_its_day(spark, sf001, scratch):
    root = os.path.join(scratch, "snap")
    day1, day2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    first = ingest.daily_feed_ingest(spark, sf001, day=day1, root=root).count()
    ingest.daily_feed_ingest(spark, sf001, day=day2, root=root).count()
    again = ingest.daily_feed_ingest(spark, sf001, day=day1, root=root).count()
    stored = spark.read.parquet(root)
    by_day = {r["feed_date"]: r["n"] for r in stored.groupBy("feed_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    src = spark.read.parquet(os.path.join(sf001, "domain_feed.parquet"))
    assert first == again == by_day[day1] == src.where(F.col("feed_date") == day1).count()
    assert by_day[day2] == src.where(F.col("feed_date") == day2).count()
    ranks = stored.where(F.col("alexa_rank").isNotNull()).select("alexa_rank").limit(5).collect()
    assert all(isinstance(r[0], int) for r in ranks)
    empty = ingest.ingest_day(src.where(F.lit(False)), day2, root).count()
    assert empty == 0 and spark.read.parquet(root).where(F.col("feed_date") == day2).count() == 0



def test_lookup_refresh_counts(spark, sf001, scratch):
    got = {r["table_name"]: r["row_count"]
           for r in lookups.lookup_refresh(spark, sf001, out=os.path.join(scratch, "lk")).collect()}
    for table, source in [("mx_status", "mx_status"), ("webmail", "webmail"), ("asn_ip4", "asn_ip4"),
                          ("tld_lookup", "tld_lookup"), ("mx_suffix", "mx_suffix"), ("top_1m", "top_domains")]:
        assert got[table] == spark.read.parquet(os.path.join(sf001, f"{source}.parquet")).count()
    cd = spark.read.parquet(os.path.join(sf001, "creation_dates.parquet"))
    assert got["create_date"] == cd.select("domain").distinct().count()
    assert got["phishing_domains"] > 0 and got["malware_domains"] > 0


def test_stream_restart_counts_every_row_once(spark, sf001):
    src = spark.read.parquet(os.path.join(sf001, "domain_feed.parquet")).toPandas()
    landing = tempfile.mkdtemp(prefix="landing-")
    cut = dt.date(2026, 10, 15)
    src[src["feed_date"] < cut].to_parquet(os.path.join(landing, "domain_feed-1.parquet"), index=False)
    work = tempfile.mkdtemp(prefix="stream-work-")
    stream_jobs.feed_stream_daily_counts(spark, landing, work=work).collect()
    src[src["feed_date"] >= cut].to_parquet(os.path.join(landing, "domain_feed-2.parquet"), index=False)
    stream_jobs.feed_stream_daily_counts(spark, landing, work=work).collect()
    got = {r["feed_date"]: (r["row_count"], r["names"])
           for r in stream_jobs.feed_stream_daily_counts(spark, landing, work=work).collect()}
    names = _norm(src["domain"].fillna(""))
    src = src.assign(name=names.where(src["domain"].notna()))
    want = {d: (len(g), g["name"][g["name"].notna() & (g["name"] != "")].nunique())
            for d, g in src.groupby("feed_date")}
    assert got == want


@pytest.mark.parametrize("name", ["dns_profile_clean", "dns_profile_refresh", "dns_profile_daily"])
def test_profile_variants_shape(spark, sf001, name):
    df = getattr(ingest, name)(spark, sf001)
    cols = df.columns
    assert len(cols) == (23 if name.endswith("clean") else 26)
    rows = df.collect()
    assert rows and all(r["domain"] for r in rows if name != "dns_profile_daily")


def test_shard_enrichment_laws(spark, sf001):
    from domainlens.plans import enrich
    got = enrich.enrich_shards_refresh(spark, sf001)
    assert len(got.columns) == 45 and "shard" in got.columns
    assert got.groupBy("shard", "domain").count().where("count > 1").count() == 0
    assert got.groupBy("domain").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    resolved = {r[0] for r in spark.read.parquet(os.path.join(sf001, "dns_answers.parquet"))
                .where("rtype = 'NS'").select("qname").distinct().collect()}
    listed = set(_norm(_pdf(spark, sf001, "domain_feed")["domain"].dropna()))
    assert {r[0] for r in got.select("domain").distinct().collect()} == resolved & listed


def test_stream_latest_state_ignores_stale_late_answers(spark, sf001):
    from domainlens.plans import dns_reports as reports
    src = _pdf(spark, sf001, "dns_answers")
    landing = tempfile.mkdtemp(prefix="answers-")
    cut = src["resolved_at"].quantile(0.5)
    # Newer answers land first; the older half arrives later, as stale lookups do.
    src[src["resolved_at"] >= cut].to_parquet(os.path.join(landing, "dns_answers-1.parquet"), index=False,
                                                           coerce_timestamps="us")
    work = tempfile.mkdtemp(prefix="stream-state-")
    stream_jobs.dns_stream_latest_state(spark, landing, work=work).collect()
    src[src["resolved_at"] < cut].to_parquet(os.path.join(landing, "dns_answers-2.parquet"), index=False,
                                                           coerce_timestamps="us")
    got = stream_jobs.dns_stream_latest_state(spark, landing, work=work)
    want = reports.dns_latest_answers(spark, sf001)
    from rows import spark_rows
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_join_equals_plain_join(spark, how):
    # Made-up skewed rows: one key holds a third of the big side.
    big = [("hot", i) for i in range(1000)] + [(f"k{i % 700}", i) for i in range(2000)] + [(None, -1)]
    small = [("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 700, 3)]
    b = spark.createDataFrame(big, "key string, n int")
    s = spark.createDataFrame(small, "key string, v string")
    got = joins.hot_key_join(b, s, "key", how, hot_rows=500)
    want = b.join(s, "key", how)
    from rows import spark_rows
    assert spark_rows(got.select("key", "n", "v")) == spark_rows(want.select("key", "n", "v"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Union" in plan


def test_hosts_that_many_domains_share_split_alike(spark, monkeypatch):
    """With a hot key from three rows on, every host still gets its parts."""
    monkeypatch.setattr(suffix, "hot_key_join", functools.partial(joins.hot_key_join, hot_rows=3))
    hosts = ["mx.mail.example.com"] * 5 + ["a.b.co.uk", "unknown", "", None]
    rows = spark.createDataFrame([(f"d{k}", h) for k, h in enumerate(hosts)], "domain string, host string")
    rules = spark.createDataFrame([("com", "exact"), ("co.uk", "exact")], "rule string, kind string")
    got = suffix.add_public_suffixes(rows, "domain", {"host": ("suffix", "owner")}, rules).collect()
    want = {"mx.mail.example.com": ("com", "example.com"), "a.b.co.uk": ("co.uk", "b.co.uk"), "unknown": ("", ""),
            "": ("", ""), None: (None, None)}
    assert len(got) == len(hosts) and all((r["suffix"], r["owner"]) == want[r["host"]] for r in got)
