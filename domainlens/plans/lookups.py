"""The nine lookup tables enrichment joins, built from landed lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.operators.lookups import earliest_create_dates, threat_flags, threat_lookup
from domainlens.session import job_dir, read_table

LOOKUP_TABLES = ("phishing_domains", "malware_domains", "mx_status", "webmail", "mx_suffix",
                 "asn_ip4", "tld_lookup", "top_1m", "create_date")


def build_lookups(spark: SparkSession, base: str, combined_threats: bool = False) -> dict[str, DataFrame]:
    """Lazy plans of every lookup table, from the lists stored under
    ``base``.  With ``combined_threats`` both threat lists come as one
    ``threat_flags`` table (one pass, one join) instead of the two stored
    lookups."""
    rules = read_table(spark, base, "suffix_rules")
    threats = read_table(spark, base, "threat_hosts")
    if combined_threats:
        lists = {"threat_flags": threat_flags(threats, rules)}
    else:
        lists = {"phishing_domains": threat_lookup(threats, rules, "phishing", "is_phishing"),
                 "malware_domains": threat_lookup(threats, rules, "malware", "is_malware")}
    return {
        **lists,
        "mx_status": read_table(spark, base, "mx_status"),
        "webmail": read_table(spark, base, "webmail"),
        "mx_suffix": read_table(spark, base, "mx_suffix"),
        "asn_ip4": read_table(spark, base, "asn_ip4"),
        "tld_lookup": read_table(spark, base, "tld_lookup"),
        "top_1m": read_table(spark, base, "top_domains").select(
            F.col("top_domain_rank").cast("int"), "domain"),
        "create_date": earliest_create_dates(read_table(spark, base, "creation_dates")),
    }


def write_lookups(lookups: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Replace each lookup table under ``out``; returns the paths."""
    paths = {}
    for name in LOOKUP_TABLES:
        path = os.path.join(out, name)
        lookups[name].write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def lookup_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rebuild all nine lookup tables under ``out`` (a new folder under the
    shared checkpoint root by default) and return ``(table_name,
    row_count)`` read back from what was written."""
    out = out or job_dir(spark, "lookups")
    paths = write_lookups(build_lookups(spark, base), out)
    counts = [spark.read.parquet(paths[n]).select(F.lit(n).alias("table_name"),
                                                  F.count(F.lit(1)).alias("row_count"))
              for n in LOOKUP_TABLES]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _replace(spark: SparkSession, base: str, name: str, out: str | None) -> DataFrame:
    """Replace one stored lookup table under ``out`` and read it back."""
    path = os.path.join(out or job_dir(spark, "lookups"), name)
    build_lookups(spark, base)[name].write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_phishing_domains(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace the phishing lookup: registered domains of phishing entries that
    are themselves listed."""
    return _replace(spark, base, "phishing_domains", out)


def build_malware_domains(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace the malware lookup, by the same self-listed registered-domain
    rule."""
    return _replace(spark, base, "malware_domains", out)


def build_create_dates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace the creation-date lookup: earliest date per domain over all
    earlier result files."""
    return _replace(spark, base, "create_date", out)
