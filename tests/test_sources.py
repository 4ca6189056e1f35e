"""Readers and writers round-trip stored tables exactly."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from domainlens.operators.dns import resolve_questions
from domainlens.sources.feed import read_feed, read_feed_tolerant
from domainlens.sources.tables import LOOKUP_SCHEMAS, load_lookup_csv, load_top_domains, scan_parquet
from rows import as_rows, spark_rows


def test_lookup_csv_round_trip(spark, sf001, scratch):
    for name in LOOKUP_SCHEMAS:
        stored = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        path = os.path.join(scratch, name)
        stored.write.option("header", "true").csv(path)
        got = load_lookup_csv(spark, path, name)
        assert got.schema == LOOKUP_SCHEMAS[name]
        assert spark_rows(got) == spark_rows(stored.select(*[F.col(f.name).cast(f.dataType)
                                                              for f in LOOKUP_SCHEMAS[name]]))


def test_top_domains_zip(spark, sf001, scratch):
    stored = spark.read.parquet(os.path.join(sf001, "top_domains.parquet")).toPandas()
    path = os.path.join(scratch, "top.zip")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("top-1m.csv", "".join(f"{r},{d}\n" for r, d in zip(stored.top_domain_rank, stored.domain)))
    got = load_top_domains(spark, [path])
    assert spark_rows(got) == as_rows((int(r), d) for r, d in zip(stored.top_domain_rank, stored.domain))


def test_nanosecond_scan(spark, scratch):
    path = os.path.join(scratch, "ns.parquet")
    t = pa.table({"domain": ["a.example"], "refresh_date": pa.array(
        [dt.datetime(2026, 11, 1, 12, 0, 0, 123456)], pa.timestamp("ns"))})
    pq.write_table(t, path)
    row = scan_parquet(spark, path, nanos_columns=("refresh_date",)).first()
    assert row["refresh_date"] == dt.datetime(2026, 11, 1, 12, 0, 0, 123456)


def test_feed_readers(spark, scratch):
    # Made-up feed lines: one good row, one short, one long, a blank line.
    good = '"a.example";ns1.example.net;192.0.2.1;DE;nginx;x@a.example;12;+1'
    lines = [good, "b.example;ns;192.0.2.2;FR;nginx;x;1", good + ";extra", ""]
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    tolerant = read_feed_tolerant(spark, path).collect()
    assert [tuple(r) for r in tolerant] == [("a.example", "ns1.example.net", "192.0.2.1", "DE")]
    full = read_feed(spark, path)
    assert full.columns == ["domain", "ns", "ip", "country_dm", "web_server", "email", "alexa_rank", "phone"]


def test_resolve_questions_marks_missing_as_failed(spark, sf001):
    answers = spark.read.parquet(os.path.join(sf001, "dns_answers.parquet"))
    some = answers.select("qname", "rtype").distinct()
    invented = spark.createDataFrame([("no-such-name.example", "A")], "qname string, rtype string")
    got = resolve_questions(some.unionByName(invented), answers)
    assert got.count() == some.count() + 1
    row = got.where(F.col("qname") == "no-such-name.example").first()
    assert row["status"] == "error" and row["records"] is None


def test_live_resolution_and_fetch_with_fakes(spark):
    from domainlens.sources.live import fetch_live, resolve_live

    # Made-up resolver and fetcher standing in for network clients.
    def resolver(qname, rtype):
        if qname.startswith("bad"):
            raise OSError("timeout")
        return [f"192.0.2.{len(qname)}", "192.0.2.1"] if rtype == "A" else None

    class Refused(Exception):
        kind = "connect"

    def fetcher(domain):
        if domain.startswith("bad"):
            raise Refused("refused")
        return f"https://{domain}/", 200, f"<title>{domain}</title>"

    qs = spark.createDataFrame([("a.example", "A"), ("a.example", "A"), ("a.example", "MX"),
                                ("bad.example", "A")], "qname string, rtype string")
    rows = {(r["qname"], r["rtype"], r["pos"]): (r["rdata"], r["status"])
            for r in resolve_live(qs, resolver, 1000, 2).collect()}
    assert rows == {("a.example", "A", 0): ("192.0.2.9", "ok"), ("a.example", "A", 1): ("192.0.2.1", "ok"),
                    ("a.example", "MX", None): (None, "error"), ("bad.example", "A", None): (None, "error")}
    ds = spark.createDataFrame([("a.example",), ("bad.example",)], "domain string")
    got = {r["domain"]: (r["status_code"], r["error_kind"]) for r in fetch_live(ds, fetcher, 1000, 2).collect()}
    assert got == {"a.example": (200, None), "bad.example": (None, "connect")}
