"""Streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinecast.session import dataset_root
from vinecast.sources import content_stamp
from vinecast.streaming.hourly_rollup import run_rollup


def hourly_stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily station summaries from the hourly readings stream.

    A stream never reads a file twice, so readings rewritten in place start a stream and a
    table of their own; over unchanged readings the job resumes. For folders that only gain
    files, ``run_rollup`` keeps one table up to date.
    """
    stamp = content_stamp(spark, f"{data_dir}/hourly_weather.parquet")
    root = f"{dataset_root(spark, data_dir)}/streams/hourly_rollup/{stamp}"
    return run_rollup(spark, data_dir, f"{root}/table", f"{root}/checkpoint", "hourly_weather.parquet")
