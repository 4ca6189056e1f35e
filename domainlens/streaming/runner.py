"""Running streaming jobs to completion and reading their result tables.

Every streaming job keeps its progress (offsets, state) in a checkpoint
folder and writes through ``foreachBatch`` into a *changelog* table: each
micro-batch's changed rows land in their own ``batch_id=<n>`` partition,
written with overwrite, so a batch replayed after a crash replaces exactly
what it wrote before and nothing is counted twice.  The current table is
the newest row per key across batches.  A job restarted on the same folder
resumes from its checkpoint and only reads files it has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, folder: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` as they arrive (only those
    whose name starts with ``name`` when given, e.g. ``domain_feed.parquet``
    or ``domain_feed-20261201.parquet``), with the schema of the files
    already there."""
    # The pattern stands in the path, so it finds single files as well as
    # tables that are folders of part files.
    path = os.path.join(folder, f"{name or ''}*.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def changelog_writer(table: str):
    """``foreachBatch`` function appending a batch's rows to ``table`` under
    its own ``batch_id`` partition (idempotent on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))
    return write


def run(stream: DataFrame, work: str, name: str, mode: str = "update",
        available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` writing into the changelog table ``<work>/<name>``
    with its checkpoint in ``<work>/_checkpoints/<name>``.  With
    ``available_now`` it processes what has arrived and stops (waited
    for); otherwise the running query is returned."""
    q = (stream.writeStream.outputMode(mode)
         .foreachBatch(changelog_writer(os.path.join(work, name)))
         .option("checkpointLocation", os.path.join(work, "_checkpoints", name)))
    if available_now:
        q = q.trigger(availableNow=True)
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query


def current_rows(spark: SparkSession, work: str, name: str, keys: list[str],
                 columns: list[str]) -> DataFrame:
    """The newest row per ``keys`` in the changelog table ``<work>/<name>``."""
    log = spark.read.parquet(os.path.join(work, name))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*columns))


def appended_rows(spark: SparkSession, work: str, name: str, columns: list[str]) -> DataFrame:
    """All rows of an append-only changelog table."""
    return spark.read.parquet(os.path.join(work, name)).select(*columns)
