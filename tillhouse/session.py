"""Session helpers: a local session for tests and the command line, and shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tillhouse") -> SparkSession:
    """Start (or reuse) a local session tuned for small runs.

    On a cluster the session comes from the cluster launcher instead; nothing in the
    library depends on these settings except that ANSI mode may be on or off.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when none is configured.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that setting is
    always respected. Only a bare local session (tests) gets a fresh temporary folder;
    without the setting a cluster session stops here, since its machines share no folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.partition("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tillhouse-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster, used for written intermediate tables."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the shared root for one job run's outputs."""
    return f"{shared_root(spark)}/tillhouse-{label}-{uuid.uuid4().hex[:12]}"


def snapshot_folder(spark: SparkSession) -> str:
    """The lasting folder under the shared root in which all runs keep their table snapshots."""
    return f"{shared_root(spark)}/tillhouse-snapshots"
