"""Sinks: feature tables with their manifests, and the forecast file.

Every function writes to a path that does not exist yet and fails on one that does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.schema import FORECAST_KEYS


def write_manifest(spark: SparkSession, names: list[str], path: str) -> None:
    """Write ordered feature names, one per line, as a single text file."""
    rows = [(i, n) for i, n in enumerate(names)]
    (spark.createDataFrame(rows, "position int, name string")
     .orderBy("position").select("name").coalesce(1).write.text(path))


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    """Read a manifest back in its written order."""
    df = spark.read.text(path).withColumn("_pos", F.monotonically_increasing_id())
    return [r.value for r in df.orderBy("_pos").collect()]


def write_features(df: DataFrame, names: list[str], path: str) -> DataFrame:
    """Write the feature table to ``path`` and, before it, ``names`` to ``<path>_manifest``; read the table back."""
    write_manifest(df.sparkSession, names, f"{path}_manifest")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sort_forecast(df: DataFrame) -> DataFrame:
    """Ascending on farm, variety, mode, type, colour and area, nulls last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in FORECAST_KEYS])


def export_forecast(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the seven forecast columns pipe-delimited, without header, sorted.

    Large forecasts become several files, sorted within and from one to the
    next. With ``single_file`` one task writes them all to one.
    """
    out = sort_forecast(df.select(*FORECAST_KEYS, "produccion"))
    if single_file:
        out = out.coalesce(1)
    out.write.option("sep", "|").option("header", False).csv(path)


def read_forecast_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a forecast written by :func:`export_forecast` (or an earlier one)."""
    from vinecast.sources.readers import read_prior_forecast_text
    return read_prior_forecast_text(spark, path)
