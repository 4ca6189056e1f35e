"""Arrow IPC stream files to Parquet."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def spark_ready_schema(schema: pa.Schema) -> pa.Schema:
    """Nanosecond timestamps cut to microseconds (Spark's precision),
    zones kept."""
    fields = []
    for f in schema:
        t = f.type
        if pa.types.is_timestamp(t) and t.unit == "ns":
            t = pa.timestamp("us", tz=t.tz)
        fields.append(pa.field(f.name, t, f.nullable))
    return pa.schema(fields)


def read_arrow_streams(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All record batches of the given Arrow stream files as one table.

    The schema comes from the first file's header; each file is streamed
    batch by batch by one task, with nanosecond timestamps cast to
    microseconds."""
    with pa.OSFile(paths[0], "rb") as f:
        target = spark_ready_schema(pa.ipc.open_stream(f).schema)
    schema = spark.createDataFrame(target.empty_table()).schema

    def convert(batches):
        for b in batches:
            for path in b.column("path").to_pylist():
                with pa.OSFile(path, "rb") as f:
                    for rb in pa.ipc.open_stream(f):
                        yield from pa.Table.from_batches([rb]).cast(target).to_batches()

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))
    return files.mapInArrow(convert, schema)


def arrow_to_parquet(spark: SparkSession, paths: list[str], out: str) -> DataFrame:
    """Convert Arrow stream files to one Parquet table at ``out`` and return
    it read back."""
    read_arrow_streams(spark, paths).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
