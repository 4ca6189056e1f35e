"""Rows stored delivery by delivery.

Every delivery has an id and is stored once, as it came: late rows are a delivery of
their own and add to what is there, a repeated delivery changes nothing.  Rows go to
a new folder first and count from the moment the log names it, so a run that stops
in between leaves no trace and can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.session import path_exists

DELIVERY = "delivery"


class DeliveryLog:
    """The deliveries stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def entries(self) -> DataFrame:
        """One row per delivery: its id, the run that stored it (1, 2, ...), that
        run's folder and the rows saved."""
        schema = "delivery string, run long, folder string, rows_saved long"
        if not path_exists(self.spark, f"{self.root}/log"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/log")

    def append(self, rows: DataFrame) -> DataFrame:
        """Store the rows of all new deliveries (their id is in the column
        ``delivery``) and return the new log entries.  Deliveries that the log knows
        are skipped whole; no other row is looked at or dropped."""
        known, folder = self.entries(), uuid.uuid4().hex
        number = (known.agg(F.max("run")).first()[0] or 0) + 1
        new = rows.withColumn(DELIVERY, F.col(DELIVERY).cast("string")).join(known.select(DELIVERY), DELIVERY, "left_anti")
        new.hint("rebalance", DELIVERY).write.partitionBy(DELIVERY).parquet(f"{self.root}/data/run={folder}")
        written = self.spark.read.schema(new.schema).parquet(f"{self.root}/data/run={folder}")
        entries = written.groupBy(DELIVERY).agg(F.count(F.lit(1)).alias("rows_saved")).select(
            DELIVERY, F.lit(number).cast("long").alias("run"), F.lit(folder).alias("folder"), "rows_saved")
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return self.entries().where(F.col("run") == number)

    def read(self, columns: str, after: int = 0) -> DataFrame:
        """The stored rows with their columns (a schema text) and their delivery, of
        the runs after one."""
        folders = [r[0] for r in self.entries().where(F.col("run") > after).select("folder").distinct().collect()]  # one a run
        schema = f"{columns}, {DELIVERY} string"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(
            *[f"{self.root}/data/run={f}" for f in folders]).drop("run")

    def last_run(self) -> int:
        return self.entries().agg(F.max("run")).first()[0] or 0
