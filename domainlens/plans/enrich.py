"""The enriched domain table: DNS profile, eight lookup joins, rule flags and
one row per domain.

The whole job is one lazy plan.  The profile is grouped by domain once;
broadcast joins keep that partitioning, the creation-date join (as large as
the feed) is a sort-merge join on ``domain`` that reuses it, and the final
distinct-on runs in the same partitions.  Only the range join's small
bucket table and the fixed lookups travel, each behind a size check.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.functions.names import last_label, normalize_name
from domainlens.operators import dns, flags, joins
from domainlens.operators.dedup import one_row_per_key
from domainlens.plans.lookups import build_lookups
from domainlens.plans.profile import clean_profile_and_latest, profile_rows
from domainlens.session import job_dir, read_table, run_date_after

ENRICHED_COLUMNS = [
    "domain", "ns", "suffix", "tld_country", "tld_manager", "a", "isp", "isp_country", "ptr",
    "cname", "mx", "mx_domain", "mx_suffix", "spf", "dmarc", "mbp", "type", "country",
    "wm_country", "wm_group", "mx_status_flag", "is_mailable", "is_disposable", "is_known_mbp",
    "is_phishing", "is_malware", "is_webmail", "www", "www_ptr", "www_cname", "mail_a",
    "mail_mx", "mail_mx_domain", "mail_mx_suffix", "mail_spf", "mail_dmarc", "mail_ptr",
    "top_domain_rank", "create_date", "refresh_date", "is_spf_block", "is_parked",
    "is_new_domain", "decision_flag"]


# Columns a lookup join adds (name -> type), filled with NULL, or false for
# flags, when that lookup is not supplied.
ABSENT_LOOKUP = {
    "tld_lookup": {"tld_country": "string", "tld_manager": "string"},
    "mx_status": {"mbp": "string", "type": "string", "country": "string",
                  "mx_status_flag": "string", "is_mailable": False, "is_disposable": False,
                  "is_known_mbp": False},
    "phishing_domains": {"is_phishing": False},
    "malware_domains": {"is_malware": False},
    "threat_flags": {"is_phishing": False, "is_malware": False},
    "webmail": {"wm_country": "string", "wm_group": "string", "is_webmail": False},
    "top_1m": {"top_domain_rank": "int"},
    "asn_ip4": {"isp": "string", "isp_country": "string"},
    "create_date": {"create_date": "timestamp_ntz"},
}


def _absent(name: str) -> list:
    return [F.lit(False).alias(c) if v is False else F.lit(None).cast(v).alias(c)
            for c, v in ABSENT_LOOKUP[name].items()]


def enrich(profile: DataFrame, lookups: dict[str, DataFrame], as_of: _dt.date | str,
           parking: str = "clean", strict_mailable: bool = False,
           keys: tuple[str, ...] = ("domain",)) -> DataFrame:
    """Enrich DNS profile rows into the 44-column table.

    ``lookups`` maps lookup names (see
    :data:`domainlens.plans.lookups.LOOKUP_TABLES`) to tables; a lookup left
    out adds its columns as NULL (flags false).  ``parking`` picks the clean
    or refresh parking rules; ``keys`` is the
    distinct-on key (``("shard", "domain")`` keeps one row per domain within
    each shard).  Flags run in the stored order: SPF block, parking (which
    reads the provider status before the suffix override), new domain, the
    mx-suffix override, mailable, then the decision."""
    steps = [
        ("tld_lookup", lambda d, t: joins.join_tld(d, t)),
        ("mx_status", lambda d, t: joins.join_mx_status(d, t)),
        ("phishing_domains", lambda d, t: joins.join_flag_lookup(d, t, "is_phishing")),
        ("malware_domains", lambda d, t: joins.join_flag_lookup(d, t, "is_malware")),
        ("webmail", lambda d, t: joins.join_webmail(d, t)),
        ("top_1m", lambda d, t: joins.join_top_rank(d, t)),
        ("asn_ip4", lambda d, t: joins.join_asn_range(d, t)),
        ("create_date", lambda d, t: joins.join_create_date(d, t)),
    ]
    if lookups.get("threat_flags") is not None:
        # Both lists prepared as one lookup: a single join adds both flags.
        steps = [st for st in steps if st[0] not in ("phishing_domains", "malware_domains")]
        steps.insert(2, ("threat_flags", lambda d, t: joins.join_threat_flags(d, t)))
    df = profile
    for name, step in steps:
        table = lookups.get(name)
        df = step(df, table) if table is not None else df.select("*", *_absent(name))
    park = flags.parked_refresh() if parking == "refresh" else flags.parked_clean()
    df = df.select("*", flags.spf_block().alias("is_spf_block"), park.alias("is_parked"),
                   flags.new_domain(as_of).alias("is_new_domain"))
    if lookups.get("mx_suffix") is not None:
        df = joins.override_by_mx_suffix(df, lookups["mx_suffix"])
    df = df.withColumn("is_mailable", flags.mailable(strict_mailable))
    extra = [k for k in keys if k not in ENRICHED_COLUMNS]
    df = df.select(*extra, *[flags.decision().alias(c) if c == "decision_flag" else F.col(c)
                             for c in ENRICHED_COLUMNS])
    order = ([F.col("refresh_date").desc_nulls_last(), F.col("create_date").asc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in ENRICHED_COLUMNS
                if c not in ("domain", "refresh_date", "create_date")])
    return one_row_per_key(df, list(keys), order)


def enrich_domains(spark: SparkSession, base: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Flagship job: the enriched table for every resolved domain under
    ``base``.  ``as_of`` defaults to the day after the newest recorded
    answer."""
    answers = read_table(spark, base, "dns_answers")
    rules = read_table(spark, base, "suffix_rules")
    profile, latest = clean_profile_and_latest(answers, rules)
    # The newest answer is also the newest latest lookup: read it from the
    # small materialized table instead of scanning every answer.
    as_of = as_of or run_date_after(latest, "resolved_at")
    return enrich(profile, build_lookups(spark, base, combined_threats=True), as_of)


def enrich_shards(spark: SparkSession, profiles: str, lookups: dict[str, DataFrame],
                  as_of: _dt.date | str, out: str) -> DataFrame:
    """Enrich every refresh-profile file under ``profiles`` in one scan,
    with the refresh parking rules, the suffix reduced to its last label,
    and one row per domain within each input file; writes one output folder
    per input file (``shard=<file name>``) and returns the written rows."""
    rows = (spark.read.parquet(profiles)
            .withColumn("shard", F.col("_metadata.file_name"))
            .withColumn("suffix", last_label("suffix")))
    enriched = enrich(rows, lookups, as_of, parking="refresh", keys=("shard", "domain"))
    enriched.write.mode("overwrite").partitionBy("shard").parquet(out)
    return spark.read.parquet(out)


def write_refresh_shards(spark: SparkSession, base: str, out: str, shards: int = 10) -> str:
    """Refresh profiles of the resolved feed listings, as resolution hands
    them over: one file per feed shard, one row per listing (a domain
    listed on several days repeats within its shard)."""
    answers = read_table(spark, base, "dns_answers")
    rules = read_table(spark, base, "suffix_rules")
    latest = dns.latest_lookups(answers)
    feed = read_table(spark, base, "domain_feed")
    rows = (feed.select(normalize_name("domain").alias("domain"), "ns", "ip", "country_dm")
            .join(dns.domain_lookups(latest), "domain"))
    profile = profile_rows(rows, latest, rules, "refresh").drop("bimi")
    shard = F.pmod(F.xxhash64("domain"), F.lit(shards)).cast("int")
    (profile.repartitionById(shards, shard).sortWithinPartitions("domain")
     .write.mode("overwrite").parquet(out))
    return out


def enrich_shards_refresh(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Write the refresh-profile shards of the resolved listings, then
    enrich them all at once, one output per shard."""
    work = work or job_dir(spark, "refresh-shards")
    profiles = write_refresh_shards(spark, base, os.path.join(work, "profiles"))
    answers = read_table(spark, base, "dns_answers")
    return enrich_shards(spark, profiles, build_lookups(spark, base, combined_threats=True),
                         run_date_after(answers, "resolved_at"), os.path.join(work, "enriched"))
