"""Reading stored tables: Parquet scans (including files written with
nanosecond timestamps) and the lookup lists as delivered in CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from domainlens.sources.feed import zip_lines


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


# Declared columns of each lookup list (the CSV header names them).
LOOKUP_SCHEMAS = {
    "mx_status": _schema(("mx_domain", StringType()), ("mbp", StringType()), ("type", StringType()),
                         ("country", StringType()), ("mx_status_flag", StringType()),
                         ("is_mailable", BooleanType()), ("is_disposable", BooleanType()),
                         ("is_known_mbp", BooleanType())),
    "webmail": _schema(("domain", StringType()), ("wm_country", StringType()),
                       ("wm_group", StringType()), ("is_webmail", BooleanType())),
    "mx_suffix": _schema(("suffix", StringType()), ("mx_status_flag", StringType()),
                         ("mbp", StringType()), ("type", StringType()), ("country", StringType())),
    "asn_ip4": _schema(("start_int", LongType()), ("end_int", LongType()), ("isp", StringType()),
                       ("isp_country", StringType())),
    "tld_lookup": _schema(("tld1", StringType()), ("tld_country", StringType()),
                          ("tld_manager", StringType())),
}
TOP_DOMAINS_SCHEMA = _schema(("top_domain_rank", IntegerType()), ("domain", StringType()))


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None,
                 nanos_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read chosen columns of one or many Parquet files as one table.

    Files written with nanosecond timestamps cannot be read as timestamps;
    naming those columns in ``nanos_columns`` reads them as integers
    (``spark.sql.legacy.parquet.nanosAsLong``, set for the session) and turns
    them into microsecond zone-less timestamps."""
    if nanos_columns:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.parquet(path)
    if columns:
        df = df.select(*columns)
    for c in nanos_columns:
        if c in df.columns:
            df = df.withColumn(c, F.timestamp_micros(F.floor(F.col(c) / 1000)).cast("timestamp_ntz"))
    return df


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to the declared types; unparsable values become
    NULL instead of failing the load."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def load_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup list delivered as CSV with a header (``mx_status``,
    ``webmail``, ``mx_suffix``, ``asn_ip4`` or ``tld_lookup``), with its
    declared column types; flags such as ``is_mailable`` become booleans."""
    schema = LOOKUP_SCHEMAS[name]
    raw = spark.read.option("header", "true").csv(path)
    return _typed(raw, schema)


def load_top_domains(spark: SparkSession, zip_paths: list[str]) -> DataFrame:
    """The zipped, headerless ``rank,domain`` popularity list."""
    files = spark.createDataFrame([(p,) for p in zip_paths], "path string").repartition(
        max(1, len(zip_paths)))
    lines = files.mapInPandas(zip_lines(None), "value string").where(F.col("value") != "")
    text = _schema(("top_domain_rank", StringType()), ("domain", StringType()))
    parsed = lines.select(F.from_csv("value", text.simpleString(), {"sep": ","}).alias("r")).select("r.*")
    return _typed(parsed, TOP_DOMAINS_SCHEMA)


