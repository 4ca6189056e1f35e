"""Mail verdicts and the reasons behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.operators import flags
from domainlens.operators.lookups import threat_flags
from domainlens.plans.enrich import enrich
from domainlens.plans.profile import clean_profile_and_latest
from domainlens.operators.web import parked_class
from domainlens.plans.dns_reports import parked_flag_clean
from domainlens.session import read_table, run_date_after

VERDICT_COLUMNS = ["domain", "mx_status_flag", "is_spf_block", "is_parked", "is_malware",
                   "is_phishing", "is_disposable", "decision_flag"]


def verdict_rows(spark: SparkSession, base: str) -> DataFrame:
    """One enriched row per resolved domain using only the lookups that
    decide mail: provider status, suffix overrides and threat lists."""
    answers = read_table(spark, base, "dns_answers")
    rules = read_table(spark, base, "suffix_rules")
    threats = read_table(spark, base, "threat_hosts")
    lookups = {
        "mx_status": read_table(spark, base, "mx_status"),
        "mx_suffix": read_table(spark, base, "mx_suffix"),
        "threat_flags": threat_flags(threats, rules),
    }
    profile, latest = clean_profile_and_latest(answers, rules)
    return enrich(profile, lookups, run_date_after(latest, "resolved_at"))


def decision_flag(spark: SparkSession, base: str) -> DataFrame:
    """Whether mail may be sent to each resolved domain, with the flags
    that decide it."""
    return verdict_rows(spark, base).select(*VERDICT_COLUMNS)


def block_reasons(df: DataFrame) -> DataFrame:
    """``(domain, mx_status_flag, reasons)`` for rows whose decision is
    false; ``reasons`` lists every blocking cause in a fixed order."""
    status = F.col("mx_status_flag")
    causes = [
        (F.coalesce(status.isin(*flags.BLOCKING_STATUSES), F.lit(False)),
         F.concat(F.lit("provider_status:"), status)),
        (F.coalesce(F.col("is_spf_block"), F.lit(False)), F.lit("spf_block")),
        (F.col("is_parked"), F.lit("parked")),
        (F.col("is_malware"), F.lit("malware")),
        (F.col("is_phishing"), F.lit("phishing")),
        (F.col("is_disposable"), F.lit("disposable")),
    ]
    reasons = F.filter(F.array(*[F.when(c, r) for c, r in causes]), lambda x: x.isNotNull())
    return (df.where(~F.col("decision_flag"))
            .select("domain", "mx_status_flag", reasons.alias("reasons")))


def mail_block_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Every reason that blocks mail to each blocked resolved domain."""
    return block_reasons(verdict_rows(spark, base))


def parking_evidence(spark: SparkSession, base: str) -> DataFrame:
    """For every domain that was both resolved and crawled: whether its DNS
    answers and whether its latest home page say that it is parked."""
    pages = (read_table(spark, base, "http_responses").where("error_kind is null")
             .select("domain", "fetched_at", "fetch_id", (parked_class() != "Not Parked").alias("parked"))
             .groupBy("domain").agg(F.max_by("parked", F.struct("fetched_at", "fetch_id")).alias("page_parked")))
    return (parked_flag_clean(spark, base).withColumnRenamed("is_parked", "dns_parked").join(pages, "domain")
            .select("domain", "dns_parked", "page_parked"))
