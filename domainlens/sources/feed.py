"""Readers of the vendor listing feed as delivered: headerless ``;``-separated
text with ``"`` quotes, plain or inside ZIP archives."""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The feed's eight fields, in file order.
FEED_FIELDS = ["domain", "ns", "ip", "country_dm", "web_server", "email", "alexa_rank", "phone"]
FEED_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in FEED_FIELDS])
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"'}
# Columns kept by the resolution hand-off.
HANDOFF_COLUMNS = ["domain", "ns", "ip", "country_dm"]
# Lines handed from an archive to Spark per Arrow batch.
ZIP_BATCH_LINES = 50_000


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed with its declared eight text columns; empty fields read as
    NULL."""
    return spark.read.schema(FEED_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(path)


def parse_feed_lines(lines: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Parse a ``value`` column of feed lines.  In PERMISSIVE mode, rows with
    a wrong field count are flagged in ``_bad``; FAILFAST raises on them."""
    schema = StructType(FEED_TEXT_SCHEMA.fields + [StructField("_bad", StringType())])
    opts = dict(CSV_OPTIONS, mode=mode, columnNameOfCorruptRecord="_bad")
    return lines.select(F.from_csv("value", schema.simpleString(), opts).alias("r")).select("r.*")


def read_feed_tolerant(spark: SparkSession, path: str) -> DataFrame:
    """The full feed with blank lines and rows of the wrong field count
    skipped, keeping ``domain, ns, ip, country_dm``.  Line-based, so quoted
    newlines are not supported."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    parsed = parse_feed_lines(lines)
    return parsed.where(F.col("_bad").isNull()).select(*HANDOFF_COLUMNS)


def zip_lines(member: str | None):
    """mapInPandas function streaming the lines of the CSV member of each
    archive path in its input (the first `.csv` member by default)."""
    def read(batches):
        for pdf in batches:
            for path in pdf["path"]:
                with zipfile.ZipFile(path) as zf:
                    name = member or next(n for n in zf.namelist() if n.lower().endswith(".csv"))
                    with zf.open(name) as raw:
                        text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                        buf = []
                        for line in text:
                            buf.append(line.rstrip("\r\n"))
                            if len(buf) >= ZIP_BATCH_LINES:
                                yield pd.DataFrame({"value": buf})
                                buf = []
                        if buf:
                            yield pd.DataFrame({"value": buf})
    return read


def read_zipped_csv(spark: SparkSession, paths: list[str], member: str | None = None,
                    positions: tuple[int, ...] = (0, 1, 2, 3, 4, 6)) -> DataFrame:
    """Read the CSV member of each archive (the first ``.csv`` one unless
    ``member`` is given) and keep the fields at ``positions``.  A row with
    the wrong field count fails the read.

    Archives are not splittable, so each is streamed by one task in Arrow
    batches; archives are spread over tasks, one path per partition."""
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    files = files.repartition(max(1, len(paths)))
    lines = files.mapInPandas(zip_lines(member), "value string").where(F.col("value") != "")
    parsed = parse_feed_lines(lines, mode="FAILFAST")
    return parsed.select(*[FEED_FIELDS[i] for i in positions])
