"""Spark session settings and the shared working folder.

Every job that cuts lineage or writes an intermediate table does it under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting points at
shared storage; a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; a cluster may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


LOCAL_DRIVER_MEMORY = "10g"  # leaves room for Python workers


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelfwise") -> SparkSession:
    """Start (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        # In local mode the driver JVM runs every task; give it a working heap.
        builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's ``spark.checkpoint.dir``.  Only a local session may leave
    it unset and gets a temporary folder of its own; on a cluster the driver's
    disk is out of the executors' reach, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder
    and continue from it.

    One pass writes it (an RDD checkpoint would compute the plan twice), a
    lost executor cannot force recomputation of the lineage, and the read
    back carries real size statistics for the optimizer.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
