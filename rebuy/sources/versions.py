"""Versioned outputs: replacing a table without deleting anything.

A job that "replaces earlier output" writes a new version folder under the
table's path, ``version=<UTC time>-<random id>``, and readers take the newest
complete version (one whose marker file exists).  Earlier versions stay on
disk until their owner removes them, so a job never deletes a path it was
given, and a reader never sees a half-written table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="
SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return fs.exists(p)


def new_version_path(base: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{base.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, base: str, marker: str = SUCCESS) -> list[str]:
    """Complete version folders under ``base``, oldest first."""
    jvm, p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
            found.append(status.getPath().toString())
    return sorted(found)


def latest_version(spark: SparkSession, base: str, marker: str = SUCCESS) -> str | None:
    versions = complete_versions(spark, base, marker)
    return versions[-1] if versions else None


def write_version(base: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` for a fresh version path and return the path."""
    path = new_version_path(base)
    write(path)
    return path


def write_parquet_version(df: DataFrame, base: str) -> str:
    return write_version(base, lambda p: df.write.parquet(p))


def write_csv_version(df: DataFrame, base: str) -> str:
    return write_version(base, lambda p: df.write.option("header", True).csv(p))


def read_latest_parquet(spark: SparkSession, base: str) -> DataFrame:
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete version under {base}")
    return spark.read.parquet(path)
