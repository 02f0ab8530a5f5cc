"""Spark session settings and the shared work folder.

Every job in this package is a lazy DataFrame plan; the session only carries
settings that keep those plans correct (UTC, so month buckets never shift) and
fast (adaptive execution, skew splitting, partition coalescing). ANSI mode
stays on; divisions that may hit zero use ``try_divide``.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins at run time:
# a side that turns out smaller than the broadcast threshold is broadcast,
# skewed shuffle partitions are split, and tiny ones are coalesced.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Bytes of a Parquet table for each partition of the shuffles that follow, and the most
# that adaptive execution may put back together. Rows take many times that in memory.
_TABLE_BYTES_PER_PARTITION = 3 << 20
_PARTITION_BYTES = 16 << 20


def build_session(
    app_name: str = "trendlift",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide; set
    ``spark.checkpoint.dir`` to a shared folder (HDFS, S3, ABFS...), because the
    jobs write their intermediate and output tables below it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def partition_for(spark: SparkSession, table_bytes: int) -> None:
    """Let shuffles have enough partitions for a table of this size.

    With a fixed number of partitions, the memory of each task would grow with the
    table. The session's number is only ever raised, and its partition size lowered.
    """
    number, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    wanted = table_bytes // _TABLE_BYTES_PER_PARTITION
    if wanted > int(spark.conf.get(number)):
        spark.conf.set(number, wanted)
    digits, unit = re.match(r"(\d+)\s*([kmgt]?)", spark.conf.get(size).lower()).groups()
    if int(digits) << 10 * " kmgt".index(unit or " ") > _PARTITION_BYTES:
        spark.conf.set(size, _PARTITION_BYTES)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none and runs in local mode (a laptop or a unit
    test), a fresh local folder is made and registered as the checkpoint
    folder, so ``checkpoint()`` and the jobs' written tables land in the same
    place. On a cluster a machine-local folder would not be shared by the
    executors, so the setting is required there.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random sub-folder; its parent is the root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="trendlift-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared root, e.g. ``work_path(spark, "trends", "pattern")``."""
    return "/".join([shared_root(spark), "trendlift", *parts])


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder (registered first if needed).

    A reliable checkpoint: the data is written to the shared folder and the
    lineage is cut, so a lost executor never recomputes what came before.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()
