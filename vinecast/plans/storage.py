"""The three feature tables as stored versions, one line of versions per state of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinecast import __version__
from vinecast.operators import panel
from vinecast.operators import weather as W
from vinecast.session import dataset_root
from vinecast.sources import content_stamp, latest_version, new_version, write_features, write_version
from vinecast.sources.readers import read_table

#: Each feature table's input, how it is built from it, and the names in its manifest.
FEATURE_TABLES = {
    "harvest_features": ("harvest", panel.harvest_feature_table,
                         [c for c in panel.HARVEST_FEATURE_TABLE if c != "produccion"]),
    "daily_weather_features": ("daily_weather", lambda daily: W.add_daily_totals(W.daily_weather_table(daily)),
                               W.DAILY_FEATURES),
    "hourly_weather_features": ("hourly_weather", W.hourly_weather_features, W.HOURLY_FEATURES),
}


def _root(spark: SparkSession, data_dir: str, name: str) -> str:
    stamp = content_stamp(spark, f"{data_dir.rstrip('/')}/{FEATURE_TABLES[name][0]}.parquet")
    return f"{dataset_root(spark, data_dir)}/{name}/{__version__}-{stamp}"


def write_current(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build a feature table from the input as it is now and store it as the newest version."""
    root = _root(spark, data_dir, name)
    source, build, names = FEATURE_TABLES[name]
    return write_features(build(read_table(spark, data_dir, source)), names, f"{new_version(root)}/table")


def current(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored feature table, built first if none is stored for the input as it is now."""
    stored = latest_version(spark, _root(spark, data_dir, name), "table")
    return spark.read.parquet(f"{stored}/table") if stored else write_current(spark, data_dir, name)


def current_features(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: current(spark, data_dir, name) for name in FEATURE_TABLES}


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel features of every season with their weather, joined first if the input has changed."""
    stamps = "-".join(_root(spark, data_dir, name).rpartition("/")[2] for name in FEATURE_TABLES)
    root = f"{dataset_root(spark, data_dir)}/enriched/{stamps}"
    stored = latest_version(spark, root)
    if stored:
        return spark.read.parquet(stored)
    return write_version(W.enrich_with_weather(*current_features(spark, data_dir).values()), root)
