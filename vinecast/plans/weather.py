"""Weather jobs and the staged feature tables that join them to the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.operators import weather as W
from vinecast.plans.storage import FEATURE_TABLES, current_features, write_current
from vinecast.session import dataset_root
from vinecast.sources import read_daily_weather, read_hourly_weather, write_version


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, year and month: 36 measure means and rain and snow totals."""
    return W.monthly_rollup(read_daily_weather(spark, data_dir))


def daily_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """January-June monthly weather, filled, one row per station and year (written)."""
    out = W.daily_weather_table(read_daily_weather(spark, data_dir))
    return write_version(out, f"{dataset_root(spark, data_dir)}/daily_weather_table")


def daily_weather_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.add_daily_totals(W.daily_weather_table(read_daily_weather(spark, data_dir)))


def daily_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-year daily table plus rain and snow totals (written, with manifest)."""
    return write_current(spark, data_dir, "daily_weather_features")


def hourly_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly afternoon temperature and light hours per station-year (written, with manifest)."""
    return write_current(spark, data_dir, "hourly_weather_features")


def gust_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest monthly gust of January to June per station and year."""
    return W.gust_peak(W.daily_weather_table(read_daily_weather(spark, data_dir)))


def daily_band_mean(spark: SparkSession, data_dir: str, a: int = 12, b: int = 16) -> DataFrame:
    return W.daily_band_mean(read_hourly_weather(spark, data_dir), a, b)


def temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.temperature_extremes(read_hourly_weather(spark, data_dir))


def hour_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.hour_month_matrix(read_hourly_weather(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.diurnal_profile(read_hourly_weather(spark, data_dir))


def monthly_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.monthly_lag(W.monthly_rollup(read_daily_weather(spark, data_dir)))


def day_night_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.day_night_totals(read_daily_weather(spark, data_dir))


def seasonal_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.seasonal_blocks(W.daily_weather_table(read_daily_weather(spark, data_dir)))


def annual_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.annual_weather(W.daily_weather_table(read_daily_weather(spark, data_dir)))


def prepare_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the three raw inputs into the three stored feature tables; report their shapes."""
    tables = {name: write_current(spark, data_dir, name) for name in FEATURE_TABLES}
    rows = [(name, df.count(), len(df.columns)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table string, rows bigint, columns int")


def enrich_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel feature row with its station-season daily and hourly weather."""
    return W.enrich_with_weather(*current_features(spark, data_dir).values())


def training_frame_of(enriched: DataFrame, lo: int = 14, hi: int = 21) -> DataFrame:
    """Labelled modelling rows, chosen by season only (never by a null target)."""
    return enriched.where(F.col("campana").between(lo, hi))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_frame_of(enrich_with_weather(spark, data_dir))
