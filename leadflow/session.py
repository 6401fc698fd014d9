"""Session settings and the shared work folder.

Jobs that write intermediate tables or new versions of the Leads target put
them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by every executor, so a table written there survives the
loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a lead job wants on any cluster: adaptive execution re-plans joins
# and coalesces small shuffle partitions at run time, skewed join partitions
# are split, and zone-less timestamps stay zone-less. Joins are broadcast
# only on sizes measured at run time (a finished shuffle stage), never on a
# file-size estimate made before reading, so a table that grows with the
# data cannot be broadcast by accident; the fixed lookups are broadcast
# explicitly after a row-count check. Partitions are sized by bytes, not by
# count: scans split files at 256 MB and adaptive execution coalesces shuffle
# partitions towards 256 MB, so the same settings serve a small test folder
# and a cluster reading 100 TB (set spark.sql.shuffle.partitions high enough
# that the largest shuffle has partitions of at most that size; on a shared
# cluster also set spark.sql.adaptive.coalescePartitions.parallelismFirst to
# false so coalescing follows the advisory size).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


# Codec of the tables a job writes; leads and profiles are mostly text, which it packs tighter than the default does.
TABLE_COMPRESSION = "zstd"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "leadflow") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from the session. Only a local-mode session without one gets a
    fresh folder of its own; on a cluster the setting is required, because a
    machine-local folder would vanish with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadflow-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used location under the shared folder for one output."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    in a single job (a checkpoint of an unpersisted plan computes it twice),
    and later readers get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path, compression=TABLE_COMPRESSION)
    return spark.read.parquet(path)
