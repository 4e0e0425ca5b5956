"""Session helpers: UTC time, adaptive execution and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every job relies on.  Time is always read in UTC so that
#: calendar parts do not depend on the machine a task runs on.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

#: Setting naming the folder under which jobs write their tables.  When unset,
#: tables go below the session's checkpoint folder, which a cluster places on
#: shared storage.
OUTPUT_DIR_SETTING = "starforge.output.dir"

#: Spark's setting that deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "starforge",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to a session passed in."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without the setting a private folder is made, so that
    tests work out of the box; on a cluster the setting is required because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="starforge-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession, job: str) -> str:
    """Folder for the tables of ``job``; a fresh one for every call.

    Uses ``starforge.output.dir`` when set, else the checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_DIR_SETTING, None) or checkpoint_root(spark).rstrip("/") + "/starforge"
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def table_root(spark: SparkSession, job: str) -> str:
    """Folder of the tables that ``job`` keeps from run to run.

    With ``starforge.output.dir`` set it is the same for every call, so a job
    meets the tables of its last run; without it each call gets a fresh one.
    """
    base = spark.conf.get(OUTPUT_DIR_SETTING, None)
    return f"{base.rstrip('/')}/{job}" if base else output_root(spark, job)


def cut_lineage(df):
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used where a plan would otherwise be recomputed with different results
    (for example after non-deterministic ids) or grows with every iteration.
    Once the rows are in that folder nothing needs the shuffles behind them, so
    Spark is told to delete these at once and not when it next frees memory.
    """
    conf = df.sparkSession.conf
    checkpoint_root(df.sparkSession)
    before = conf.get(SHUFFLE_CLEANUP_SETTING, None)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # Spark reads the setting when a frame is made.  ``df`` itself may run again, so it keeps its shuffles.
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP_SETTING)
        else:
            conf.set(SHUFFLE_CLEANUP_SETTING, before)
