"""Writers: the daily snapshot, sized and equal shards, tables and the
serving database."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domainlens.session import checkpoint_root

# Low bits of monotonically_increasing_id holding the row index in a partition.
_ROW_BITS = 33


def alexa_rank(c="alexa_rank"):
    """Rank text to an integer: 1 to 9 digits after trimming spaces, else
    NULL."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(r"^[0-9]{1,9}\z"), t.cast("int"))


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(observed_df)`` and return the rows it wrote, counted by an
    observation during the same pass (no second read)."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return obs.get.get("rows", 0)


def write_daily_snapshot(day_rows: DataFrame, root: str, day: _dt.date | str) -> int:
    """Store one feed day under ``root/feed_date=<day>``, replacing that day
    only (an empty day leaves an empty partition), and return the day's row
    count.  Reading ``root`` discovers ``feed_date`` from the folders."""
    day = _dt.date.fromisoformat(str(day))
    path = os.path.join(root, f"feed_date={day.isoformat()}")
    return write_counted(day_rows.drop("feed_date"),
                         lambda d: d.write.mode("overwrite").parquet(path))


def write_sized_shards(df: DataFrame, out: str, max_rows: int) -> DataFrame:
    """Write ``df`` as Parquet files of at most ``max_rows`` rows each and
    return ``(file_no, row_count)`` per written file, numbered from 1 in
    file-name order."""
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    df.write.mode("overwrite").option("maxRecordsPerFile", max_rows).parquet(out)
    spark = df.sparkSession
    per_file = (spark.read.parquet(out).select(F.col("_metadata.file_name").alias("file"))
                .groupBy("file").agg(F.count(F.lit(1)).alias("row_count")))
    # One row per file: numbering them is a window over a handful of rows.
    return per_file.select(F.row_number().over(Window.orderBy("file")).cast("int").alias("file_no"),
                           "row_count")


def number_rows(df: DataFrame, order: list, name: str) -> tuple[DataFrame, int]:
    """Add column ``name``, each row's place in ``order`` from 0, and return the
    frame with its row count.

    No global window: the rows are range-partitioned and sorted on ``order``,
    numbered inside each partition, and written to the checkpoint folder so the two
    passes below see the same numbering.  Only the per-partition row counts reach the
    driver, to turn local numbers into global positions."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1))
              .checkpoint())
    counts = sorted((r["_part"], r["n"]) for r in
                    ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, cnt in counts:
        offsets.append((part, total))
        total += cnt
    off = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    return (ranged.join(F.broadcast(off), "_part").withColumn(name, F.col("_offset") + F.col("_idx"))
            .select(*df.columns, name)), total


def split_equal_shards(df: DataFrame, n: int, order: list) -> DataFrame:
    """Add ``shard`` (1..n): rows in ``order`` are cut into ``n`` contiguous
    shards of ``N // n`` rows, the last taking the remainder; with fewer
    than ``n`` rows everything goes to shard ``n``."""
    numbered, total = number_rows(df, order, "_pos")
    size = total // n
    shard = F.lit(n) if size == 0 else F.least(F.floor(F.col("_pos") / F.lit(size)) + 1, F.lit(n))
    return numbered.withColumn("shard", shard.cast("int")).drop("_pos")


def write_table(df: DataFrame, out: str, schema: StructType | None = None) -> str:
    """Replace the Parquet table at ``out``, conforming ``df`` to ``schema``
    (select, order and cast by name) when given."""
    if schema is not None:
        df = conform(df, schema)
    df.write.mode("overwrite").parquet(out)
    return out


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of ``schema``; drop the rest."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 max_writers: int = 16) -> int:
    """Empty the serving table and load ``df`` into it over JDBC, with at
    most ``max_writers`` concurrent connections; returns the rows loaded.
    The truncate-and-load is not atomic."""
    loaded = df.coalesce(max_writers)
    (loaded.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties))
    return df.sparkSession.read.jdbc(url, table, properties=properties).count()


def shard_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows per shard folder of a table written with ``partitionBy('shard')``."""
    return spark.read.parquet(out).groupBy("shard").agg(F.count(F.lit(1)).alias("row_count"))
