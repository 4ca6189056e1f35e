"""Parquet tables that change by key.

A table is cut into hash buckets by its key.  Every change writes the buckets it
touches into a new folder and then a new manifest, which names the folder that holds
each bucket now; all other files stay as they are.  The manifest is the commit: a
reader sees the old version or the new one, and a run that stops before it leaves the
table unchanged.  Two writers that start from the same version can't both commit.

Inside a bucket rows are sorted by the key and its files carry Bloom filters, so a
lookup of a few keys opens only their buckets and skips most row groups.  Files of
older versions stay until storage rules remove them, so long reads never break.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from domainlens.session import materialize, path_exists

BUCKET = "bucket_no"
# As many keys as the Parquet reader compares with Bloom filters one by one.
FEW_KEYS = 10
_MANIFEST = "bucket int, folder string, row_count long, buckets int, content string, mark long"


class Version(NamedTuple):
    number: int
    folders: dict[int, str]  # by bucket; an empty bucket has none
    rows: dict[int, int]
    buckets: int
    schema: StructType
    mark: int


class KeyedTable:
    """A table at ``root`` with one row per ``key``; rows without a key are left out."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key

    def version(self) -> Version | None:
        """What the newest manifest says, or None before the first write."""
        if not path_exists(self.spark, f"{self.root}/manifests"):
            return None
        stored = self.spark.read.parquet(f"{self.root}/manifests")
        newest = stored.agg(F.max("version")).first()[0]
        rows = stored.where(F.col("version") == newest).collect()  # one row a bucket
        full = [r for r in rows if r["bucket"] is not None]
        return Version(newest, {r["bucket"]: r["folder"] for r in full}, {r["bucket"]: r["row_count"] for r in full},
                       rows[0]["buckets"], StructType.fromJson(json.loads(rows[0]["content"])), rows[0]["mark"])

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame, buckets: int) -> tuple[dict[int, str], dict[int, int]]:
        folder = uuid.uuid4().hex
        path = f"{self.root}/data/{folder}"
        (rows.where(F.col(self.key).isNotNull()).withColumn(BUCKET, self._bucket(buckets))
         .repartitionById(buckets, F.col(BUCKET)).sortWithinPartitions(BUCKET, self.key)
         .write.option(f"parquet.bloom.filter.enabled#{self.key}", "true")
         .option("parquet.bloom.filter.adaptive.enabled", "true").partitionBy(BUCKET).parquet(path))
        written = self.spark.read.schema(StructType([*rows.schema.fields, StructField(BUCKET, IntegerType())])).parquet(path)
        counts = {r[BUCKET]: r["count"] for r in written.groupBy(BUCKET).count().collect()}  # one row a bucket
        return dict.fromkeys(counts, folder), counts

    def _commit(self, number: int, folders: dict[int, str], counts: dict[int, int], buckets: int, schema: StructType, mark: int) -> None:
        rows = [(b, f, counts[b], buckets, schema.json(), mark) for b, f in sorted(folders.items())]
        (self.spark.createDataFrame(rows or [(None, None, 0, buckets, schema.json(), mark)], _MANIFEST)
         .coalesce(1).write.parquet(f"{self.root}/manifests/version={number}"))

    def replace(self, rows: DataFrame, buckets: int | None = None, mark: int = 0) -> None:
        """Make ``rows`` the whole content.  A new table gets ``buckets`` buckets (by
        default the session's shuffle width); ``mark`` is a number of the caller's,
        stored with the version."""
        now = self.version()
        buckets = buckets or (now.buckets if now else int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        folders, counts = self._write(rows, buckets)
        self._commit(now.number + 1 if now else 1, folders, counts, buckets, rows.schema, mark)

    def merge(self, changes: DataFrame, mark: int | None = None) -> list[int]:
        """Put each row of ``changes`` (the table's columns) in the place of the row
        with its key, or add it.  Returns the buckets written anew."""
        now, changes = self.version(), materialize(changes)
        touched = sorted(r[0] for r in changes.where(F.col(self.key).isNotNull()).select(
            self._bucket(now.buckets)).distinct().collect())  # one a bucket at most
        kept = self.read(touched, now).join(changes.select(self.key), self.key, "left_anti")
        columns = now.schema.fieldNames()
        folders, counts = self._write(kept.select(columns).union(changes.select(columns)), now.buckets)
        self._commit(now.number + 1, now.folders | folders, now.rows | counts, now.buckets, now.schema,
                     now.mark if mark is None else mark)
        return touched

    def read(self, buckets: list[int] | None = None, version: Version | None = None) -> DataFrame:
        """The current rows, of some buckets or of all."""
        now = version or self.version()
        paths = [f"{self.root}/data/{f}/{BUCKET}={b}" for b, f in now.folders.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], now.schema)
        return self.spark.read.schema(now.schema).parquet(*paths)

    def lookup(self, keys: DataFrame, column: str) -> DataFrame:
        """The rows whose key stands in ``column`` of ``keys``, compared exactly."""
        now = self.version()
        wanted = keys.select(F.col(column).alias(self.key)).where(F.col(self.key).isNotNull()).distinct()
        few = [r[0] for r in wanted.limit(FEW_KEYS + 1).collect()]
        if len(few) <= FEW_KEYS:
            buckets = self.spark.createDataFrame([(k,) for k in few], wanted.schema).select(self._bucket(now.buckets))
            return self.read([r[0] for r in buckets.collect()], now).where(F.col(self.key).isin(few))
        buckets = [r[0] for r in wanted.select(self._bucket(now.buckets)).distinct().collect()]
        return self.read(buckets, now).join(wanted, self.key, "left_semi")
