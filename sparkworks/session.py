"""Session construction and shared-storage locations.

Every job in the library runs on a caller-supplied ``SparkSession``.  This
module only offers a convenience builder with the settings the library relies
on (UTC session time zone, adaptive execution with skew handling) and the
helper that decides where jobs write intermediate tables and outputs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes.  UTC makes date and hour buckets independent of
# the machine; AQE re-plans joins and partition counts from runtime sizes and
# splits skewed shuffle partitions (a single product or user may hold a large
# share of all rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Only sides whose estimated size is below this are broadcast; larger
    # sides fall back to a sort-merge join.  The estimate comes from file
    # statistics at plan time and from shuffle sizes at run time (AQE).
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "sparkworks",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that may change on a running session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write checkpoints, intermediate tables and file outputs below it, so
    that every executor (and a restarted job) sees them.  When the setting is
    absent on a local-mode session, as in tests, a fresh folder is created and
    registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sparkworks-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one job's output."""
    return f"{shared_root(spark)}/sparkworks/{name}/{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Store a table as Parquet below the shared root and read it back.

    Later jobs then start from the files: a lost executor costs one read, not the
    work before it.
    """
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
