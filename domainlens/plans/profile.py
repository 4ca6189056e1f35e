"""DNS profile rows in the three stored variants.

``clean``: one 23-column row per resolved domain.
``daily``: one 26-column row per listing of a feed day, with the feed's own
name servers, address and country next to the resolved ``ns1``.
``refresh``: one 26-column row per resolved domain, with the feed's name
servers (never resolved), BIMI, and 'No SPF' / 'No DMARC' when TXT answers
exist but none matches.

Every text column is a projection of the per-domain lookup bundle, so the
wide rows are shuffled once (by domain).  Public suffixes and reverse names
are computed on narrow ``(domain, key)`` frames and joined back by domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.functions.names import last_label, normalize_name
from domainlens.functions.text import join_present
from domainlens.operators import dns
from domainlens.operators.suffix import add_public_suffixes
from domainlens.session import materialize

CLEAN_COLUMNS = [
    "domain", "ns", "suffix", "a", "ip_int", "ptr", "cname", "mx", "mx_domain",
    "mx_suffix", "spf", "dmarc", "www", "www_ptr", "www_cname", "mail_a", "mail_mx",
    "mail_mx_domain", "mail_mx_suffix", "mail_spf", "mail_dmarc", "mail_ptr",
    "refresh_date"]
DAILY_COLUMNS = (CLEAN_COLUMNS[:2] + ["ns1", "ip", "country_dm"] + CLEAN_COLUMNS[2:])
REFRESH_COLUMNS = (CLEAN_COLUMNS[:2] + ["ip", "country_dm"] + CLEAN_COLUMNS[2:12]
                   + ["bimi"] + CLEAN_COLUMNS[12:])
VARIANTS = ("clean", "daily", "refresh")


def _columns(variant: str) -> dict:
    """Text columns computed from the lookup columns of a row."""
    no_spf = "No SPF" if variant == "refresh" else "None"
    no_dmarc = "No DMARC" if variant == "refresh" else "None"
    return {
        "ns_resolved": join_present(dns.names_list(dns.records("", "NS"))),
        "a": dns.address_list(""),
        "ip_int": dns.ip_int(),
        "first_a": dns.first_address(""),
        "cname": dns.alias_list(""),
        "mx": dns.mx_list(""),
        "mx_host": dns.mx_host(""),
        "spf": dns.policy_record("", "", "spf", no_spf),
        "dmarc": dns.policy_record("_dmarc", "", "dmarc", no_dmarc),
        "bimi": dns.bimi_record(),
        "www": dns.address_list("www"),
        "www_cname": dns.alias_list("www"),
        "mail_a": dns.address_list("mail"),
        "mail_mx": dns.mx_list("mail"),
        "mail_mx_host": dns.mx_host("mail"),
        "mail_spf": dns.policy_record("mail", "mail", "spf", no_spf),
        "mail_dmarc": dns.policy_record("_dmarc.mail", "mail", "dmarc", no_dmarc),
    }


def profile_rows(rows: DataFrame, latest: DataFrame, rules: DataFrame,
                 variant: str = "clean") -> DataFrame:
    """Profile columns for ``rows``, which carry ``domain`` (a lookup name),
    the lookup columns of :func:`domainlens.operators.dns.domain_lookups` and
    ``refreshed_at`` (all NULL for a name without recorded answers, which
    then reads as failed lookups), plus any feed columns the variant keeps."""
    if variant not in VARIANTS:
        raise ValueError(f"unknown variant {variant!r}")
    # The wide rows feed three branches (the rows themselves, their hosts'
    # suffixes and their reverse-name keys): materialize them once, without the
    # lookups that their text columns were made from.
    kept = [c for c in rows.columns if not c.startswith("lk_")]
    wide = materialize(rows.select(*kept, dns.is_ok("", "A").alias("a_ok"),
                                   *[c.alias(n) for n, c in _columns(variant).items()]))
    # Public suffixes of the domain and of both first exchangers, on a narrow
    # frame with one row per domain.
    hosts = add_public_suffixes(
        wide.select("domain", F.col("domain").alias("name"), "mx_host", "mail_mx_host"),
        "domain",
        {"name": ("psl_suffix", "_reg"), "mx_host": ("mx_suffix", "mx_domain"),
         "mail_mx_host": ("mail_mx_suffix", "mail_mx_domain")},
        rules).select("domain", "psl_suffix", "mx_suffix", "mx_domain",
                      "mail_mx_suffix", "mail_mx_domain").dropDuplicates(["domain"])
    out = dns.add_reverse_names(wide, latest, {
        "ptr_found": F.col("first_a"),
        "www_ptr_found": F.when(F.col("www") != "None", F.col("www")),
        "mail_ptr_found": F.when(F.col("mail_a") != "None", F.col("mail_a")),
    })
    out = out.join(hosts, "domain", "left")
    derived = {
        "ptr": F.when(~F.col("a_ok"), F.lit("None")).otherwise(F.col("ptr_found")),
        "www_ptr": F.when(F.col("www") == "None", F.lit("None")).otherwise(F.col("www_ptr_found")),
        "mail_ptr": F.when(F.col("mail_a") == "None", F.lit("None")).otherwise(F.col("mail_ptr_found")),
        "refresh_date": F.col("refreshed_at").cast("timestamp_ntz"),
        "ns": F.coalesce("ns_resolved", F.lit("No Result")),
        "ns1": F.coalesce("ns_resolved", F.lit("error")),
        "suffix": F.col("psl_suffix") if variant == "daily" else last_label("psl_suffix"),
    }
    if variant != "clean":
        derived.pop("ns")      # the feed's own name servers are kept
    columns = {"clean": CLEAN_COLUMNS, "daily": DAILY_COLUMNS, "refresh": REFRESH_COLUMNS}[variant]
    return out.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in columns])


def clean_profile_and_latest(answers: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean profile and the materialized latest-lookup table it was
    built from (which callers can reuse, e.g. for the newest answer time)."""
    latest = materialize(dns.latest_lookups(answers))
    return profile_rows(dns.domain_lookups(latest), latest, rules, "clean"), latest


def clean_profile(answers: DataFrame, rules: DataFrame) -> DataFrame:
    """23-column clean profile, one row per resolved domain."""
    return clean_profile_and_latest(answers, rules)[0]


def refresh_profile(answers: DataFrame, rules: DataFrame, listing: DataFrame) -> DataFrame:
    """26-column refresh profile, one row per resolved domain; ``listing``
    supplies the feed's ``ns``, ``ip`` and ``country_dm`` per lookup name
    (one row per ``name``)."""
    latest = materialize(dns.latest_lookups(answers))
    feed_cols = listing.select(F.col("name").alias("domain"), "ns", "ip", "country_dm")
    rows = dns.domain_lookups(latest).join(feed_cols, "domain", "left")
    return profile_rows(rows, latest, rules, "refresh")


def daily_profile(answers: DataFrame, rules: DataFrame, day_rows: DataFrame) -> DataFrame:
    """26-column daily profile, one row per feed row in ``day_rows``; rows
    are joined on their normalized name, and a NULL or empty name gets NULL
    DNS columns."""
    latest = materialize(dns.latest_lookups(answers))
    rows = (day_rows.select(normalize_name("domain").alias("domain"), "ns", "ip", "country_dm")
            .join(dns.domain_lookups(latest), "domain", "left"))
    out = profile_rows(rows, latest, rules, "daily")
    usable = F.col("domain").isNotNull() & (F.col("domain") != "")
    keep = ["domain", "ns", "ip", "country_dm"]
    return out.select(*[F.col(c) if c in keep else F.when(usable, F.col(c)).alias(c)
                        for c in DAILY_COLUMNS])
