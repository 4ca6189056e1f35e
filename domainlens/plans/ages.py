"""Domain age reports over the creation-date lookup."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.operators.lookups import earliest_create_dates
from domainlens.session import read_table, run_date_after

# Upper bounds (inclusive, in days) of the age bands after 'future'.
AGE_BANDS = ((30, "0-30"), (365, "31-365"), (1825, "366-1825"))
# Quantiles reported by the age summary.
AGE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def _default_run_date(spark: SparkSession, base: str):
    """The day after the newest feed day of the snapshot under ``base``."""
    return run_date_after(read_table(spark, base, "domain_feed"), "feed_date")


def domain_ages(creation_dates: DataFrame, as_of) -> DataFrame:
    """``(domain, age_days)`` from each domain's earliest creation date;
    NULL when it has none."""
    cd = earliest_create_dates(creation_dates)
    return cd.select("domain", F.datediff(F.lit(as_of).cast("date"),
                                          F.to_date("create_date")).alias("age_days"))


def age_band(age) -> F.Column:
    band = F.when(age.isNull(), F.lit("unknown")).when(age < 0, F.lit("future"))
    for hi, name in AGE_BANDS:
        band = band.when(age <= hi, F.lit(name))
    return band.otherwise(F.lit("over-1825"))


def domain_age_buckets(spark: SparkSession, base: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Domains per age band at ``as_of`` (default: the day after the newest
    feed day)."""
    as_of = as_of or _default_run_date(spark, base)
    ages = domain_ages(read_table(spark, base, "creation_dates"), as_of)
    return (ages.groupBy(age_band(F.col("age_days")).alias("band"))
            .agg(F.count(F.lit(1)).alias("domains")))


def approx_age_quantiles(spark: SparkSession, base: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Approximate age quantiles (days) over domains with a creation date,
    from one mergeable quantile sketch per partition."""
    as_of = as_of or _default_run_date(spark, base)
    ages = domain_ages(read_table(spark, base, "creation_dates"), as_of).where(
        F.col("age_days").isNotNull())
    qs = F.percentile_approx("age_days", list(AGE_QUANTILES), QUANTILE_ACCURACY)
    arr = ages.agg(qs.alias("v"))
    return arr.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(q) for q in AGE_QUANTILES]).alias("q"),
        F.col("v").alias("age_days"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.age_days").cast("double").alias("age_days"))
