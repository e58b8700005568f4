"""Scans of the panel and weather tables with declared schemas.

Parquet tables are read by name and cast to the declared types. Delimited text
(raw panel and weather files are pipe-delimited with a header) is read as text,
cast; the panel's columns are renamed by position, so a header spelled
differently (``CAMPAÑA``) still lands on the right column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinecast.schema import (
    DAILY_WEATHER_SCHEMA, HARVEST_SCHEMA, HOURLY_WEATHER_SCHEMA,
    PRIOR_FORECAST_SCHEMA, TABLE_SCHEMAS,
)


def _cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; project tables get their declared schema."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return _cast_to(df, schema)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = "|", header: bool = True, by_name: bool = False,
                   line_breaks: bool = False) -> DataFrame:
    """Read delimited text and cast it to ``schema``, taking columns by position or, with ``by_name``, by header.

    Values are read as text first so that casting follows Spark's ``try_cast``
    rules: a malformed number becomes null instead of failing the job. Quotes
    inside quoted values are doubled. With ``line_breaks`` quoted values may
    hold them; each file is then read by one task, so large deliveries should
    come as several files.
    """
    raw = spark.read.options(sep=sep, header=header, escape='"', multiLine=line_breaks).csv(path)
    if by_name:
        raw = raw.select(*[F.col(f"`{f.name}`") for f in schema.fields])
    if len(raw.columns) < len(schema.fields):
        raise ValueError(f"{path}: expected {len(schema.fields)} columns, found {len(raw.columns)}")
    raw = raw.select(raw.columns[: len(schema.fields)]).toDF(*schema.fieldNames())
    return raw.select([F.expr(f"try_cast(`{f.name}` as {f.dataType.simpleString()})").alias(f.name)
                       for f in schema.fields])


def read_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "harvest")


def read_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_weather")


def read_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_weather")


def read_prior_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_forecast")


def read_harvest_text(spark: SparkSession, path: str, sep: str = "|", line_breaks: bool = False) -> DataFrame:
    """The raw harvest file: 11 pipe-delimited columns, whatever its header calls them."""
    return read_delimited(spark, path, HARVEST_SCHEMA, sep=sep, line_breaks=line_breaks)


def read_daily_weather_text(spark: SparkSession, path: str, sep: str = "|", line_breaks: bool = False) -> DataFrame:
    return read_delimited(spark, path, DAILY_WEATHER_SCHEMA, sep=sep, by_name=True, line_breaks=line_breaks)


def read_hourly_weather_text(spark: SparkSession, path: str, sep: str = "|", line_breaks: bool = False) -> DataFrame:
    return read_delimited(spark, path, HOURLY_WEATHER_SCHEMA, sep=sep, by_name=True, line_breaks=line_breaks)


def read_prior_forecast_text(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """An earlier forecast file: seven fields, no header."""
    return read_delimited(spark, path, PRIOR_FORECAST_SCHEMA, sep=sep, header=False)
