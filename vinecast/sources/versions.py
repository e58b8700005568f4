"""Stored tables and models in versions.

Each write makes a new folder and readers take the newest complete one. Nothing
is replaced in place, so results read earlier stay valid, and a run that stops
half-way leaves the last complete version in force.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version(root: str) -> str:
    """A fresh folder under ``root``; later versions sort after earlier ones."""
    return f"{root}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str, last_part: str = "") -> str | None:
    """The newest version under ``root`` whose ``last_part``, the part written last, is complete."""
    marker = "/".join(p for p in ("*", last_part, "_SUCCESS") if p)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{marker}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    versions = {status.getPath().toString().removesuffix(marker[1:]) for status in found}
    return max(versions) if versions else None


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the newest version under ``root`` and read it back."""
    path = new_version(root)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def content_stamp(spark: SparkSession, path: str) -> str:
    """A short text that changes when files under ``path`` are added, removed or rewritten.

    Only names, lengths and times are read, never the files' content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    count, mixed = files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return f"{count}-{(mixed or 0) & (1 << 64) - 1:016x}"


def write_whole(df: DataFrame, root: str, column: str) -> None:
    """Store ``df`` under ``root`` as a table whose parts, one for each value of ``column``, can be replaced."""
    df.write.partitionBy(column).parquet(f"{new_version(root)}/whole")


def replace_part(df: DataFrame, root: str, column: str, value: int) -> None:
    """Let ``df`` take the place of the stored rows with this ``value`` of ``column``; no other row is written."""
    table = latest_version(df.sparkSession, root, "whole")
    df.drop(column).write.parquet(new_version(f"{table}/parts/{value}"))


def read_parts(spark: SparkSession, root: str, column: str, columns: list[str]) -> DataFrame:
    """The table stored under ``root`` with the newest version of each replaced part."""
    table = latest_version(spark, root, "whole")
    parts = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/parts/*")
    found = parts.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(parts) or []
    replaced = {int(s.getPath().getName()): latest_version(spark, s.getPath().toString()) for s in found}
    replaced = {value: path for value, path in replaced.items() if path}
    whole = spark.read.parquet(f"{table}/whole")
    kind = whole.schema[column].dataType
    out = whole.where(~F.col(column).isin(list(replaced)) | F.col(column).isNull()).select(columns) if replaced else whole.select(columns)
    for value, path in sorted(replaced.items()):
        out = out.union(spark.read.parquet(path).withColumn(column, F.lit(value).cast(kind)).select(columns))
    return out
