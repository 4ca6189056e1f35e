"""What is left to resolve, and what changed since names were last resolved.

``dns_answers`` holds the answers of the regular runs and ``dns_rechecks``
those of later checks of some names; the change reports read both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domainlens.functions.names import exchanger_host
from domainlens.operators import dns
from domainlens.operators.suffix import add_public_suffixes
from domainlens.plans.dns_reports import dns_question_plan
from domainlens.session import read_table


def _all_answers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dns_answers").unionByName(read_table(spark, base, "dns_rechecks"))


def _newest_two(lookups: DataFrame, key: list[str]) -> DataFrame:
    """``key`` with its newest lookup as struct ``new`` and the one before as
    ``old``; keys with a single lookup are left out.  Ranks are cut to two
    before the shuffle, so a name checked very often stays small."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("resolved_at").desc_nulls_last()))
    facts = F.struct(*[c for c in lookups.columns if c not in key])
    ranked = lookups.withColumn("age", rank).where("age <= 2").select(*key, "age", facts.alias("l"))
    return (ranked.groupBy(*key).agg(F.max(F.when(F.col("age") == 1, F.col("l"))).alias("new"),
                                     F.max(F.when(F.col("age") == 2, F.col("l"))).alias("old"))
            .where(F.col("old").isNotNull()))


def dns_answer_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per name and record type looked up at least twice: the times and states
    of the two newest lookups, and the records that went and came between them.
    Host names compare without case, TXT records with it."""
    ok = F.col("status") == "ok"
    text = F.when(F.col("rtype") == "TXT", F.col("rdata")).otherwise(F.lower("rdata"))
    lookups = (_all_answers(spark, base).groupBy("qname", "rtype", "resolved_at")
               .agg(F.when(F.bool_or(ok), "ok").otherwise("error").alias("status"),
                    F.collect_set(F.when(ok, text)).alias("records")))
    pairs = _newest_two(lookups, ["qname", "rtype"]).select(
        "qname", "rtype", F.col("old.resolved_at").alias("previous_at"), F.col("new.resolved_at").alias("resolved_at"),
        F.col("old.status").alias("previous_status"), F.col("new.status").alias("status"),
        F.array_sort(F.array_except("old.records", "new.records")).alias("removed"),
        F.array_sort(F.array_except("new.records", "old.records")).alias("added"))
    return pairs.withColumn("changed", (F.col("previous_status") != F.col("status"))
                            | (F.size("removed") > 0) | (F.size("added") > 0))


def mail_provider_moves(spark: SparkSession, base: str) -> DataFrame:
    """Resolved domains whose two newest successful exchanger lookups name
    different providers (registered domains of the first exchanger).  Failed
    lookups say nothing about the provider and are passed over."""
    answers = _all_answers(spark, base)
    order = F.struct(F.col("pos").isNull(), "pos", "rdata")
    lookups = (answers.where((F.col("rtype") == "MX") & (F.col("status") == "ok") & F.col("rdata").isNotNull())
               .groupBy(F.col("qname").alias("domain"), "resolved_at").agg(F.min(order)["rdata"].alias("first")))
    pairs = (_newest_two(lookups, ["domain"])
             .select("domain", exchanger_host(F.col("old.first")).alias("old_host"),
                     exchanger_host(F.col("new.first")).alias("new_host"),
                     F.col("old.resolved_at").alias("old_seen_at"), F.col("new.resolved_at").alias("new_seen_at"))
             .where("old_host <> new_host")  # the same host is the same provider
             .join(dns.resolved_domains(answers), "domain", "left_semi"))
    providers = {"old_host": ("old_suffix", "old_provider"), "new_host": ("new_suffix", "new_provider")}
    return (add_public_suffixes(pairs, "domain", providers, read_table(spark, base, "suffix_rules"))
            .where("old_provider <> new_provider")
            .select("domain", "old_provider", "new_provider", "old_seen_at", "new_seen_at"))


def dns_unanswered_questions(spark: SparkSession, base: str) -> DataFrame:
    """Planned questions that still lack an answer: never asked ('missing') or
    failed when last tried ('error')."""
    found = dns.resolve_questions(dns_question_plan(spark, base), read_table(spark, base, "dns_answers"))
    return found.where("status <> 'ok'").select(
        F.when(F.col("rtype").isin("PTR", "TXT"), 2).otherwise(1).alias("round"), "qname", "rtype",
        F.when(F.col("resolved_at").isNull(), "missing").otherwise("error").alias("state"),
        F.col("resolved_at").alias("last_tried"))
