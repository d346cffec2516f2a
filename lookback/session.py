"""Session-level helpers: shared folders, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "spark.lookback.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A session without one gets a fresh folder only when it runs in local mode,
    where the machine's own disk is the shared storage; a cluster session must
    name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lookback-checkpoint-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Root folder for tables, exports, models and stores this library writes.

    ``spark.lookback.workspace`` when set, else a folder beside the checkpoints.
    """
    try:
        configured = spark.conf.get(WORKSPACE_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    parent = root.rsplit("/", 1)[0] if "/" in root else root
    path = f"{parent}/lookback-workspace"
    spark.conf.set(WORKSPACE_CONF, path)
    return path


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace(spark)] + [p.strip("/") for p in parts])


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the workspace for one run's output."""
    return workspace_path(spark, kind, uuid.uuid4().hex[:12])


def materialize(df: DataFrame, kind: str) -> DataFrame:
    """Writes ``df`` to a new workspace folder and reads it back.

    A lineage cut that survives executor loss (the data sits in shared
    storage), for inputs that several later jobs read.
    """
    spark = df.sparkSession
    folder = run_folder(spark, f"work/{kind}")
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and start a new lineage.

    Used between rounds of iterative jobs so a lost executor recomputes from
    the last round, not from the scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows.  A larger side is returned
    unchanged, so the join falls back to a shuffle (and AQE may still choose
    a broadcast from runtime sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read local paths."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def default_session(app: str = "lookback", cores: int | str = "*") -> SparkSession:
    """A local session with the settings the library is tuned for (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", os.environ.get("LOOKBACK_SHUFFLE_PARTITIONS", "8"))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    return builder.getOrCreate()
