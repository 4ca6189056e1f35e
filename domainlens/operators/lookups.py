"""Lookup tables built from raw lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.functions.names import host_of_entry
from domainlens.operators.suffix import split_hosts


def threat_lookup(threat_hosts: DataFrame, rules: DataFrame, list_name: str,
                  flag_col: str) -> DataFrame:
    """Registered domains of one threat list's entries that are themselves
    listed: ``(domain, <flag_col> = true)``, one row per domain.

    An entry's host is the entry lower-cased, cut before the first '/', with
    trailing dots removed; its registered domain comes from the suffix
    rules.  That domain is kept only when it equals some entry of the same
    list exactly, so a listed subdomain alone never flags its parent."""
    entries = threat_hosts.where(F.col("list_name") == list_name).select("full_domain")
    hosts = entries.select(host_of_entry("full_domain").alias("host"))
    parts = split_hosts(hosts, "host", rules)
    candidates = (parts.where(F.col("registered_domain") != "")
                  .select(F.col("registered_domain").alias("domain")).distinct())
    listed = entries.select(F.col("full_domain").alias("domain"))
    return (candidates.join(listed, "domain", "left_semi")
            .select("domain", F.lit(True).alias(flag_col)))


def threat_flags(threat_hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Both threat lookups in one pass: ``(domain, is_phishing,
    is_malware)`` for every domain on either list, by the self-listed
    registered-domain rule of :func:`threat_lookup`."""
    entries = threat_hosts.select("list_name", "full_domain",
                                  host_of_entry("full_domain").alias("host"))
    parts = split_hosts(entries, "host", rules).where(F.col("registered_domain") != "")
    candidates = (entries.join(parts, "host")
                  .select("list_name", F.col("registered_domain").alias("domain")))
    listed = entries.select("list_name", F.col("full_domain").alias("domain"))
    return (candidates.join(listed, ["list_name", "domain"], "left_semi")
            .groupBy("domain")
            .agg(F.bool_or(F.col("list_name") == "phishing").alias("is_phishing"),
                 F.bool_or(F.col("list_name") == "malware").alias("is_malware")))


def earliest_create_dates(creation_dates: DataFrame) -> DataFrame:
    """One row per distinct domain with its earliest non-NULL
    ``create_date`` (NULL when all are NULL); domains compared exactly."""
    return (creation_dates.groupBy("domain")
            .agg(F.min("create_date").cast("timestamp_ntz").alias("create_date")))
