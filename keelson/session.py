"""Session construction and shared storage locations.

Jobs that write (raw tables, staging tables, saved interactions, streaming
state) need a folder every executor can reach. On a cluster that is the folder
named by ``spark.checkpoint.dir``; the library reads it from the session and
never falls back to a machine-local folder there. Only a local-mode session
without the setting gets a fresh private folder, which is what tests and
laptop runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Target size of one shuffle partition and of one file split: large enough
# to keep task overhead small, small enough to sort and aggregate in memory
# without heavy spilling on a typical 4-8 GB executor core slot.
PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = PARTITION_BYTES, minimum: int = 8) -> int:
    """Shuffle partitions for a job expected to shuffle ``shuffle_bytes``.

    At 100 TB of input with a few TB shuffled by the largest join, this gives
    tens of thousands of partitions; adaptive execution then coalesces the
    small ones and splits skewed ones at run time.
    """
    return max(minimum, -(-int(shuffle_bytes) // partition_bytes))


def build_session(
    master: str | None = None,
    app_name: str = "keelson",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    ``shuffle_partitions`` defaults to Spark's own value; on a cluster size it
    with :func:`shuffle_partitions_for` so one shuffle partition holds about
    ``PARTITION_BYTES``. Adaptive execution coalesces partitions towards the
    same advisory size and splits skewed join partitions; file splits are
    capped at the same size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). When neither is set and the session
    runs in local mode, a fresh private folder is created and registered; on
    a cluster a missing setting is an error, because a folder on one machine
    is not visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at storage shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
