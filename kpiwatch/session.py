"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast; larger ones are joined by
# a shuffle instead.
BROADCAST_ROW_LIMIT = 200_000


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "kpiwatch") -> SparkSession:
    """A session for local runs: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh temporary folder, so that tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running kpiwatch jobs")
        root = tempfile.mkdtemp(prefix="kpiwatch-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name, unique to this run, under the shared work folder."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension table only after counting it; beyond the limit a normal
    shuffle join is used."""
    return F.broadcast(df) if df.count() <= limit else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a job reads one intermediate table in several branches (a model and the
    rows it scores, for example): without it each branch would recompute the table from
    the source, scans, shuffles and Python stages included. The checkpoint is reliable,
    so a lost executor does not lose it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
