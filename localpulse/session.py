"""Session settings and the shared work folder.

The settings favour large inputs: adaptive execution re-plans joins from measured sizes (a join side becomes a
broadcast only when its shuffle output is measured under the threshold), splits skewed join partitions and
coalesces small shuffle partitions; runtime Bloom filters cut the fact side of a selective star join before it is
shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings applied by build_session; callers may override any of them.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "localpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package's scale settings.

    ``master`` is left to the cluster launcher when None. ``shuffle_partitions`` should be sized so that one
    partition of the largest shuffle fits comfortably in an executor core's memory (AQE then coalesces).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SCALE_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs keep state and intermediate tables.

    On a cluster this must be a shared file system (HDFS, object store); it is read from the session and never
    invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and job state"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder for one job and one set of inputs, in the folder that holds every session's work root.

    Spark names a session's checkpoint folder at random, so what must outlive the session stands beside it. The same
    job over the same inputs always gets the same folder, so a restarted job finds its own progress and a rerun
    replaces its own earlier output.
    """
    digest = hashlib.sha1("\x1f".join(keys).encode("utf-8")).hexdigest()[:16] if keys else "default"
    return f"{work_root(spark).rsplit('/', 1)[0]}/{job}/{digest}"
