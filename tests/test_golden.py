"""Hand-derived cases for the rules whose behaviour is easy to get wrong.
All names and addresses here are made up for the tests (documentation
ranges and example domains)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from domainlens.functions.ipv4 import ipv4_to_int
from domainlens.functions.names import normalize_name
from domainlens.operators import joins
from domainlens.operators.dedup import one_row_per_domain
from domainlens.operators.lookups import threat_lookup
from domainlens.operators.suffix import add_public_suffix
from domainlens.plans.profile import clean_profile, refresh_profile
from domainlens.sources.sinks import split_equal_shards

RULES = [("com", "exact", False), ("net", "exact", False), ("uk", "exact", False),
         ("co.uk", "exact", False), ("io", "exact", False), ("github.io", "exact", True),
         ("ck", "wildcard", False), ("www.ck", "exception", False)]
ANSWERS = "qname string, rtype string, pos int, rdata string, status string, resolved_at timestamp_ntz"
T1 = dt.datetime(2026, 11, 1, 12, 0)
T2 = dt.datetime(2026, 11, 2, 12, 0)


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "rule string, kind string, is_private boolean")


def single(df, col):
    return [r[col] for r in df.collect()]


def test_normalize_name(spark):
    df = spark.createDataFrame([("Ex_am ple.COM..",), ("bücher.de",), ("a.com. ",), (None,), ("...",)],
                               "d string")
    assert single(df.select(normalize_name("d").alias("n")), "n") == [
        "example.com", "bcher.de", "a.com.", None, ""]


def test_public_suffix_split(spark, rules):
    hosts = ["mx.a.co.uk", "u.github.io", "a.b.ck", "www.ck", "co.uk", "host.invalid", "ck", ""]
    df = spark.createDataFrame([(h,) for h in hosts] + [(None,)], "h string")
    got = {r["h"]: (r["suffix"], r["registered_domain"])
           for r in add_public_suffix(df, "h", rules).collect()}
    assert got == {
        "mx.a.co.uk": ("co.uk", "a.co.uk"), "u.github.io": ("github.io", "u.github.io"),
        "a.b.ck": ("b.ck", "a.b.ck"), "www.ck": ("ck", "www.ck"), "co.uk": ("co.uk", ""),
        "host.invalid": ("", ""), "ck": ("", ""), "": ("", ""), None: (None, None)}


def test_ipv4_to_int(spark):
    texts = ["192.0.2.1, 192.0.2.2", "255.255.255.255", "0.0.0.0", "01.2.3.4", "256.1.1.1",
             "None", " 1.2.3.4", "1.2.3", None]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    assert single(df.select(ipv4_to_int("ip").alias("v")), "v") == [
        3221225985, 4294967295, 0, None, None, None, None, None, None]


def _answers(spark):
    rows = [
        # x.com: exchangers listed against preference order; two SPF-like records.
        ("x.com", "NS", 0, "NS1.Host.net.", "ok", T1),
        ("x.com", "MX", 0, "20 B.x.com.", "ok", T1), ("x.com", "MX", 1, "10 a.y.net.", "ok", T1),
        ("x.com", "TXT", 0, '"v=spf1 -all"', "ok", T1), ("x.com", "TXT", 1, '"spf2.0/pra"', "ok", T1),
        # nomx.com: an SPF record but no exchanger.
        ("nomx.com", "NS", 0, "ns1.host.net.", "ok", T1),
        ("nomx.com", "TXT", 0, '"v=spf1 -all"', "ok", T1),
        # nullmx.com: the null exchanger.
        ("nullmx.com", "NS", 0, "ns1.host.net.", "ok", T1), ("nullmx.com", "MX", 0, "0 .", "ok", T1),
        # dead.com: only failed lookups.
        ("dead.com", "NS", None, None, "error", T1), ("dead.com", "A", None, None, "error", T1),
        # two.com: www has two addresses, so no single reverse name.
        ("two.com", "NS", 0, "ns1.host.net.", "ok", T1),
        ("www.two.com", "A", 0, "192.0.2.1", "ok", T1), ("www.two.com", "A", 1, "192.0.2.2", "ok", T1),
        ("192.0.2.1", "PTR", 0, "h1.example.net.", "ok", T1),
        # stale.com: the newer lookup wins even though the older row comes later.
        ("stale.com", "NS", 0, "ns1.host.net.", "ok", T2),
        ("stale.com", "A", 0, "192.0.2.9", "ok", T2),
        ("stale.com", "A", 0, "192.0.2.8", "ok", T1),
        ("192.0.2.9", "PTR", 0, "192.0.2.9", "ok", T2),
        # unrelated.com: exchangers and only an unrelated TXT record.
        ("unrelated.com", "NS", 0, "ns1.host.net.", "ok", T1),
        ("unrelated.com", "MX", 0, "10 mx.host.net.", "ok", T1),
        ("unrelated.com", "TXT", 0, '"site-verify=abc"', "ok", T1),
    ]
    return spark.createDataFrame(rows, ANSWERS)


def test_clean_profile_cases(spark, rules):
    got = {r["domain"]: r for r in clean_profile(_answers(spark), rules).collect()}
    assert set(got) == {"x.com", "nomx.com", "nullmx.com", "dead.com", "two.com", "stale.com",
                        "unrelated.com"}
    x = got["x.com"]
    assert x["mx"] == "20: b.x.com, 10: a.y.net"
    assert (x["mx_domain"], x["mx_suffix"]) == ("x.com", "com")
    assert x["spf"] == "spf2.0/pra"
    assert x["ns"] == "NS1.Host.net"
    assert got["nomx.com"]["spf"] == "None"
    n = got["nullmx.com"]
    assert (n["mx"], n["mx_domain"], n["mx_suffix"]) == ("0:", "", "")
    d = got["dead.com"]
    assert (d["ns"], d["a"], d["ptr"], d["cname"], d["mx"], d["spf"], d["ip_int"], d["mx_domain"]) == (
        "No Result", "None", "None", "none", "None", "None", None, None)
    assert d["suffix"] == "com"
    t = got["two.com"]
    assert t["www"] == "192.0.2.1, 192.0.2.2" and t["www_ptr"] is None
    s = got["stale.com"]
    assert (s["a"], s["ip_int"], s["ptr"]) == ("192.0.2.9", 3221225993, "None")
    assert s["refresh_date"] == T2
    assert got["unrelated.com"]["spf"] == "None"


def test_refresh_profile_texts(spark, rules):
    listing = spark.createDataFrame([("unrelated.com", "ns9.feed.net", "192.0.2.7", "DE")],
                                    "name string, ns string, ip string, country_dm string")
    got = {r["domain"]: r for r in refresh_profile(_answers(spark), rules, listing).collect()}
    assert got["unrelated.com"]["spf"] == "No SPF"
    assert got["unrelated.com"]["ns"] == "ns9.feed.net"
    assert got["x.com"]["ns"] is None


def test_range_join_edges(spark):
    asn = spark.createDataFrame([(100, 200, "A", "XX"), (65530, 65540, "B", "YY")],
                                "start_int long, end_int long, isp string, isp_country string")
    ips = spark.createDataFrame([(v,) for v in (99, 100, 200, 201, None, 65535, 65536)], "ip_int long")
    got = sorted((r["ip_int"] if r["ip_int"] is not None else -1, r["isp"])
                 for r in joins.join_asn_range(ips, asn).collect())
    assert got == [(-1, None), (99, None), (100, "A"), (200, "A"), (201, None), (65535, "B"),
                   (65536, "B")]


def test_override_keeps_nulls_and_parking_reads_status_first(spark):
    rows = spark.createDataFrame(
        [("a.com", "com", "Parked Domain", "P1"), ("b.com", "edu", "Valid", "P2")],
        "domain string, mx_suffix string, mx_status_flag string, mbp string")
    rows = rows.withColumn("type", F.lit("t")).withColumn("country", F.lit("c"))
    sfx = spark.createDataFrame([("com", None, None, None, None), ("edu", "Parked Domain", "E", None, None)],
                                "suffix string, mx_status_flag string, mbp string, type string, country string")
    got = {r["domain"]: r for r in joins.override_by_mx_suffix(rows, sfx).collect()}
    assert got["a.com"]["mx_status_flag"] is None and got["a.com"]["mbp"] is None
    assert got["b.com"]["mx_status_flag"] == "Parked Domain"


def test_one_row_per_domain_prefers_newest(spark):
    df = spark.createDataFrame(
        [("a.com", T1, None, "x"), ("a.com", T2, None, "y"), ("b.com", None, None, "z")],
        "domain string, refresh_date timestamp_ntz, create_date timestamp_ntz, v string")
    got = {r["domain"]: r["v"] for r in one_row_per_domain(df).collect()}
    assert got == {"a.com": "y", "b.com": "z"}


def test_threat_lookup_needs_self_listing(spark, rules):
    hosts = spark.createDataFrame(
        [("phishing", "bad.com"), ("phishing", "a.bad.com"), ("phishing", "x.host.com"),
         ("phishing", "bad.com"), ("phishing", "Evil.COM/login?x=1"), ("malware", "x.host.com")],
        "list_name string, full_domain string")
    got = single(threat_lookup(hosts, rules, "phishing", "is_phishing"), "domain")
    assert got == ["bad.com"]


def test_longest_tld_match(spark):
    tld = spark.createDataFrame([("uk", "GB", "U"), ("k", "K", "K"), ("co.uk", None, "C2"),
                                 ("co.uk", "GB", "C1")],
                                "tld1 string, tld_country string, tld_manager string")
    s = spark.createDataFrame([("co.uk",), ("org.uk",), ("zz",)], "suffix string")
    got = {r["suffix"]: (r["tld1"], r["tld_country"], r["tld_manager"])
           for r in joins.longest_tld_match(s, tld).collect()}
    assert got == {"co.uk": ("co.uk", "GB", "C1"), "org.uk": ("uk", "GB", "U"), "zz": (None, None, None)}


@pytest.mark.parametrize("n_rows, expected", [(25, [2] * 9 + [7]), (3, [3])])
def test_equal_shards(spark, n_rows, expected):
    df = spark.createDataFrame([(i,) for i in range(n_rows)], "k int")
    got = split_equal_shards(df, 10, [F.col("k")])
    sizes = [r["n"] for r in got.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).orderBy("shard").collect()]
    assert sizes == expected
    if n_rows == 3:
        assert single(got.select("shard").distinct(), "shard") == [10]
    order = [r["k"] for r in got.orderBy("shard", "k").collect()]
    assert order == list(range(n_rows))
