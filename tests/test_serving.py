"""The served table: merges equal a full rebuild, lookups read little."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from domainlens.plans import serving
from domainlens.plans.lookups import build_lookups
from domainlens.session import read_table
from domainlens.sources.keyed_table import BUCKET, KeyedTable
from rows import spark_rows


def files(root: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(f"{root}/data") for f in names if f.endswith(".parquet")}


def test_merge_touches_only_the_buckets_of_changed_keys(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k")
    table.replace(spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("v")), buckets=20)
    before, old = table.version(), files(table.root)
    change = spark.createDataFrame([("7", 1), ("new", 2), (None, 3)], "k string, v int")
    touched = table.merge(change)
    after = table.version()
    assert 1 <= len(touched) <= 2 and old < files(table.root)
    assert {b for b in before.folders if before.folders[b] != after.folders[b]} == set(touched)
    assert table.merge(change) == touched  # once more: the same rows
    rows = {r["k"]: r["v"] for r in table.read().collect()}
    assert len(rows) == 1001 and (rows["7"], rows["new"], rows["8"]) == (1, 2, 0)


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    table = KeyedTable(spark, f"{scratch}/t", "k")
    table.replace(spark.createDataFrame([("a", 1)], "k string, v int"))
    commit = KeyedTable._commit
    monkeypatch.setattr(KeyedTable, "_commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        table.merge(spark.createDataFrame([("a", 2)], "k string, v int"))
    assert table.read().collect() == [("a", 1)]
    monkeypatch.setattr(KeyedTable, "_commit", commit)
    table.merge(spark.createDataFrame([("a", 2)], "k string, v int"))
    assert table.read().collect() == [("a", 2)]


def test_empty_tables_and_changes(spark, scratch):
    table, none = KeyedTable(spark, f"{scratch}/t", "k"), spark.createDataFrame([], "k string, v int")
    assert table.version() is None
    table.replace(none)
    assert table.merge(none) == [] and table.read().count() == 0 and table.lookup(none, "k").count() == 0
    table.merge(spark.createDataFrame([("a", 2)], "k string, v int"))
    assert table.read().collect() == [("a", 2)]


def test_a_small_lookup_reads_its_buckets_only(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k")
    table.replace(spark.range(5000).select(F.concat(F.lit("k"), "id").alias("k"), "id"), buckets=16)
    keys = spark.createDataFrame([("k17",), ("k4001",), ("K17",), (None,)], "name string")
    found = table.lookup(keys, "name")
    assert sorted(r["id"] for r in found.collect()) == [17, 4001]
    assert len(found.inputFiles()) <= 3 < len(table.read().inputFiles())
    assert "PushedFilters: [In(k" in found._jdf.queryExecution().toString()
    many = table.lookup(spark.range(0, 5000, 100).select(F.concat(F.lit("k"), "id").alias("name")), "name")
    assert many.count() == 50 and BUCKET not in many.columns


@pytest.mark.parametrize("folder", [f for f in ("sf0.01", "odd") if (data_dir() / f).exists()])
def test_merging_rechecks_equals_a_full_publish(spark, scratch, folder):
    base = str(data_dir() / folder)
    merged = serving.serving_table_upsert(spark, base, f"{scratch}/served", "2026-12-01")
    both = read_table(spark, base, "dns_answers").unionByName(read_table(spark, base, "dns_rechecks"))
    full = serving.served_table(spark, f"{scratch}/full")
    serving.publish(full, both, read_table(spark, base, "suffix_rules"), build_lookups(spark, base, combined_threats=True), "2026-12-01")
    assert spark_rows(merged) == spark_rows(full.read())


def test_few_rechecked_domains_rewrite_few_buckets(spark, sf001, scratch):
    answers, rules = read_table(spark, sf001, "dns_answers"), read_table(spark, sf001, "suffix_rules")
    lookups, table = build_lookups(spark, sf001, combined_threats=True), serving.served_table(spark, f"{scratch}/served")
    serving.publish(table, answers, rules, lookups, "2026-12-01")
    before = {r["domain"]: r for r in table.read().collect()}
    name = min(before)
    recheck = spark.createDataFrame([(f"mail.{name}", "A", 0, "10.9.9.9", "ok")], "qname string, rtype string, pos int, rdata string, status string")
    recheck = recheck.withColumn("resolved_at", F.lit("2026-11-30 23:00:00").cast(answers.schema["resolved_at"].dataType))
    assert len(serving.merge_rechecks(table, answers, recheck, rules, lookups, "2026-12-01")) == 1
    after = {r["domain"]: r for r in table.read().collect()}
    assert after[name]["mail_a"] == "10.9.9.9" and {k for k in after if after[k] != before[k]} == {name}
