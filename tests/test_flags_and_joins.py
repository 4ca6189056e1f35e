"""Flags, lookup joins and the survivor rule on rows whose results follow by
hand from the stated rules.  All rows are made up for these tests."""

from __future__ import annotations

import pytest

from domainlens.operators import joins
from domainlens.operators.dedup import one_row_per_domain

PARKING = "mx_status_flag string, www_cname string, ptr string, ns string, a string"
DECISION = "mx_status_flag string, is_spf_block boolean, is_parked boolean, is_malware boolean, is_phishing boolean, is_disposable boolean"


def _joined(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_lookup_joins_keep_rows_and_fill_flags(spark):
    df = spark.createDataFrame([("a.de", "de", "mx.example"), ("b.io", "io", "MX.example"), ("c.de", None, None)],
                               "domain string, suffix string, mx_domain string")
    tld = spark.createDataFrame([("de", "Germany", "x"), ("de", "Germany", "y")], "tld1 string, tld_country string, tld_manager string")
    assert _joined(joins.join_tld(df, tld), "domain", "tld_manager") == [("a.de", "x"), ("a.de", "y"), ("b.io", None), ("c.de", None)]
    status = spark.createDataFrame([("mx.example", "Mail", "t", "DE", "Valid", True, None, None)],
                                   "mx_domain string, mbp string, type string, country string, mx_status_flag string, "
                                   "is_mailable boolean, is_disposable boolean, is_known_mbp boolean")
    assert _joined(joins.join_mx_status(df, status), "domain", "mbp", "is_mailable", "is_disposable") == [
        ("a.de", "Mail", True, False), ("b.io", None, False, False), ("c.de", None, False, False)]
    bad = lambda flag, name: spark.createDataFrame([(name, True)], f"domain string, {flag} boolean")
    assert _joined(joins.join_threat_lists(df, bad("is_phishing", "a.de"), bad("is_malware", "b.io")), "domain", "is_phishing", "is_malware") == [
        ("a.de", True, False), ("b.io", False, True), ("c.de", False, False)]
    webmail = spark.createDataFrame([("a.de", "DE", "g", True), ("b.io", None, None, None)],
                                    "domain string, wm_country string, wm_group string, is_webmail boolean")
    assert _joined(joins.join_webmail(df, webmail), "domain", "wm_group", "is_webmail") == [
        ("a.de", "g", True), ("b.io", None, False), ("c.de", None, False)]
    top = spark.createDataFrame([(7, "a.de"), (9, "a.de")], "top_domain_rank int, domain string")
    assert _joined(joins.join_top_rank(df, top), "domain", "top_domain_rank") == [("a.de", 7), ("a.de", 9), ("b.io", None), ("c.de", None)]


def test_survivor_is_newest_then_oldest_creation_then_smallest(spark):
    rows = [("a", "2026-09-01", "2020-01-01", "1"), ("a", "2026-09-02", "2021-01-01", "2"), ("a", "2026-09-02", None, "0"),
            ("b", None, None, None), ("b", None, None, "x"), ("b", None, None, "y"), ("c", None, "2020-01-01", "z"), ("c", "2026-09-01", None, "w")]
    df = spark.createDataFrame(rows, "domain string, refresh_date string, create_date string, isp string")
    assert _joined(one_row_per_domain(df), "domain", "isp") == [("a", "2"), ("b", "x"), ("c", "w")]
