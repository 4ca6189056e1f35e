"""Session helpers: building a session, shared folders, table access and
size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows for a lookup table we hint as a broadcast.  Larger
# inputs fall back to a shuffled join (AQE may still broadcast them at
# runtime if their real size turns out small).
BROADCAST_MAX_ROWS = 2_000_000


def build_session(app: str = "domainlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on:
    UTC session time, ANSI mode, adaptive execution with skew-join
    splitting, and no web UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.speculation": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can
    reach.  Only a local-mode session without the setting gets a fresh
    temporary folder, so that tests and laptops work out of the box.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if root.startswith("file:"):
            root = root[len("file:"):]
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="domainlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of
    a job's outputs or streaming progress."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` (one file or a folder of part files)
    stored under the folder ``base``, as it is now."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage Spark can read."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return False
        raise


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` as a broadcast side only after checking it has at most
    ``max_rows`` rows; otherwise leave it to a shuffled join.

    The check runs ``limit(max_rows + 1).count()``, which stops reading as
    soon as the bound is exceeded."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return a frame
    reading it back: for an intermediate result that several branches of a
    plan read, so it is computed once, and so a lost executor recomputes
    from the checkpoint rather than from the raw inputs."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_date_after(df: DataFrame, column: str):
    """The calendar day after the newest value of ``column``: the default run
    date of a batch that processes a landed snapshot."""
    row = df.agg(F.date_add(F.to_date(F.max(column)), 1).alias("d")).first()
    return row["d"]
