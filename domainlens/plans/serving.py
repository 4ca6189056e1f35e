"""The served table: enriched records by domain, kept current and looked up by key.

A full publish enriches every resolved domain.  Between two publishes, later checks
of some names only touch the domains that own them: those are enriched again from
all answers and merged into the served table, and every other file stays as it is.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.operators import dns
from domainlens.plans.enrich import ENRICHED_COLUMNS, enrich
from domainlens.plans.lookups import build_lookups
from domainlens.plans.profile import clean_profile
from domainlens.session import job_dir, materialize, read_table, run_date_after
from domainlens.sources.keyed_table import KeyedTable

LOG = logging.getLogger(__name__)


def served_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "domain")


def publish(table: KeyedTable, answers: DataFrame, rules: DataFrame, lookups: dict[str, DataFrame],
            as_of: _dt.date | str) -> None:
    """Make the enriched records of all resolved domains the table's content."""
    table.replace(enrich(clean_profile(answers, rules), lookups, as_of).select(*ENRICHED_COLUMNS))


def checked_domains(answers: DataFrame, rechecks: DataFrame) -> DataFrame:
    """``domain``: resolved domains whose record depends on a name in
    ``rechecks`` (the domain or a host under it)."""
    touched = rechecks.select(F.explode(dns.owners()).alias("o")).select(F.col("o.owner").alias("domain")).distinct()
    return dns.resolved_domains(answers.unionByName(rechecks)).join(touched, "domain", "left_semi")


def answers_of(domains: DataFrame, answers: DataFrame) -> DataFrame:
    """The answers that the records of ``domains`` depend on: of their own names,
    and the reverse names of their addresses."""
    own = (answers.where("rtype <> 'PTR'").withColumn("o", F.explode(dns.owners()))
           .join(domains.select(F.col("domain").alias("_d")), F.col("o.owner") == F.col("_d"), "left_semi").drop("o"))
    own = materialize(own)
    addresses = own.where("rtype = 'A' and rdata is not null").select(F.col("rdata").alias("qname")).distinct()
    return own.unionByName(answers.where("rtype = 'PTR'").join(addresses, "qname", "left_semi"))


def merge_rechecks(table: KeyedTable, answers: DataFrame, rechecks: DataFrame, rules: DataFrame,
                   lookups: dict[str, DataFrame], as_of: _dt.date | str) -> list[int]:
    """Enrich the domains that ``rechecks`` touches from both answer tables and
    merge them into the served table; returns the buckets written anew.

    The result equals a full publish from both tables at the same run date, but for
    reverse names: a recheck of an address alone reaches the served rows with the next
    publish.  Repeating a merge changes no row."""
    domains = materialize(checked_domains(answers, rechecks))
    both = answers_of(domains, answers.unionByName(rechecks))
    profile = clean_profile(both, rules).join(domains, "domain", "left_semi")
    touched = table.merge(enrich(profile, lookups, as_of).select(*ENRICHED_COLUMNS))
    LOG.info("served table: %d of %d buckets rewritten", len(touched), table.version().buckets)
    return touched


def serving_table_upsert(spark: SparkSession, base: str, root: str | None = None,
                         as_of: _dt.date | str | None = None) -> DataFrame:
    """The served table after merging the domains of the later checks
    (``dns_rechecks``) into it.  Without a table at ``root`` the regular answers are
    published there first."""
    answers, rechecks = read_table(spark, base, "dns_answers"), read_table(spark, base, "dns_rechecks")
    rules, lookups = read_table(spark, base, "suffix_rules"), build_lookups(spark, base, combined_threats=True)
    as_of = as_of or run_date_after(answers.select("resolved_at").union(rechecks.select("resolved_at")), "resolved_at")
    table = served_table(spark, root or os.path.join(job_dir(spark, "serving"), "domains_enriched"))
    if table.version() is None:
        publish(table, answers, rules, lookups, as_of)
    merge_rechecks(table, answers, rechecks, rules, lookups, as_of)
    return table.read().select(*ENRICHED_COLUMNS)


def lookup_domains(table: KeyedTable, keys: DataFrame) -> DataFrame:
    """The published record of each distinct ``domain`` in ``keys`` (exact,
    case-sensitive), with ``found`` false for keys that are not published.  Only the
    keys' buckets are read, and nothing is enriched."""
    found = table.lookup(keys, "domain").withColumn("_found", F.lit(True))
    wanted = keys.select(F.col("domain").alias("key")).distinct()
    return wanted.join(found, wanted["key"] == found["domain"], "left").select(
        "key", F.coalesce("_found", F.lit(False)).alias("found"), *ENRICHED_COLUMNS)


def domain_lookup_batch(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The published record of every listed raw domain, matched exactly as the
    lookup service would (so 'Example.COM.' is not found), with a ``found`` flag.
    Without a served table at ``root`` the regular answers are published there first."""
    table = served_table(spark, root or os.path.join(job_dir(spark, "serving"), "domains_enriched"))
    if table.version() is None:
        answers = read_table(spark, base, "dns_answers")
        publish(table, answers, read_table(spark, base, "suffix_rules"), build_lookups(spark, base, combined_threats=True),
                run_date_after(answers, "resolved_at"))
    return lookup_domains(table, read_table(spark, base, "domain_feed").select("domain").where("domain is not null"))
