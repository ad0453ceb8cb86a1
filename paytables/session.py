"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from real shuffle
# sizes (so a dimension is broadcast only once its measured size is below
# the threshold), coalesces small partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running totals per key, digests of ingested rows) is
    # kept in RocksDB on local disk rather than on the heap, and only the
    # changes of each micro-batch are written to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STORE_CONF = "spark.paytables.store"


def build_session(
    master: str = "local[*]",
    app_name: str = "paytables",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    When none is configured and the session runs in local mode, a fresh
    folder is created and set; on a cluster a missing setting is an error,
    because a machine-local folder would not survive losing an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="paytables-ck-")
    sc.setCheckpointDir(folder)
    return folder


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    Taken from spark.paytables.store when set, else a folder beside the
    checkpoints.
    """
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/paytables-store"
