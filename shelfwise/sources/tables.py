"""Reading the raw Parquet tables and publishing result tables."""

from __future__ import annotations

import time

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it, for tasks that
    write files of their own."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw input table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_collection(spark: SparkSession, path: str, schema, fmt: str = "json", id_columns: tuple[str, ...] = ()) -> DataFrame:
    """Scan a document collection with a declared schema (no inference) and
    turn whole numbers stored as doubles into longs."""
    df = spark.read.schema(schema).format(fmt).load(path)
    for c in id_columns:
        df = df.withColumn(c, df[c].cast("bigint"))
    return df


def union_datasets(*dfs: DataFrame) -> DataFrame:
    """Concatenate datasets by column name, keeping duplicate rows."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a new path (``append`` adds files to one).

    A partitioned write first rebalances rows by the partition columns:
    adaptive execution then merges small partitions and splits a hot one, so
    each table partition gets a few well-sized files instead of one small
    file per task.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)


def write_report(spark: SparkSession, root: str, **figures) -> str:
    """Write named figures (a count, an error, a cost) as a one-row headed
    CSV, as a new version under ``root``; returns its path."""
    names = sorted(figures)
    row = spark.createDataFrame([tuple(float(figures[n]) for n in names)], ", ".join(f"{n} double" for n in names))
    path = new_version_path(root)
    row.coalesce(1).write.option("header", True).csv(path)
    return path


def new_version_path(root: str) -> str:
    """A new ``version=<micros>`` folder under ``root``; later versions sort higher."""
    return f"{root.rstrip('/')}/version={time.time_ns() // 1000}"


def publish_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write a new complete version of a table under ``root`` and return its path.

    Each build lands in its own version folder and becomes visible only when
    Spark commits the job, so readers of :func:`read_current` switch from the
    old table to the new one at once, never see a half-written one, and no
    earlier version is deleted.
    """
    path = new_version_path(root)
    write_table(df, path, "errorifexists", partition_by)
    return path


def commit_version(spark: SparkSession, path: str) -> None:
    """Mark a version folder that holds several tables as complete."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job finished writing ``path`` (it holds ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed Parquet version written by :func:`publish_version`."""
    return spark.read.parquet(current_version_path(spark, root))


def current_version_path(spark: SparkSession, root: str) -> str:
    """Path of the newest committed version folder under ``root``."""
    jvm = spark.sparkContext._jvm
    root_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root_path):
        raise FileNotFoundError(f"no table under {root}")
    versions = [
        int(status.getPath().getName().split("=", 1)[1])
        for status in fs.listStatus(root_path)
        if status.isDirectory()
        and status.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    ]
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return f"{root.rstrip('/')}/version={max(versions)}"
