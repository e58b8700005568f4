"""Incremental daily summaries of hourly station readings (Structured Streaming).

Readings are read as a file stream with a declared schema and aggregated per
(station, UTC date). No watermark is set: a reading, however late, must update
its own day, so the state keeps one small row per station-day (bounded by the
calendar, not by the number of readings). Each micro-batch appends only the days
that it changed, with its number; the reader takes each day's newest summary.
The query's checkpoint records which files were consumed, so a restart resumes
there, and a batch that runs twice appends equal rows that count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.operators.weather import hourly_daily_summary
from vinecast.schema import HOURLY_WEATHER_SCHEMA

OUTPUT_COLUMNS = ["id_estacion", "date", "readings", "temperature_avg_from_12_to_16",
                  "temperature_avg_from_1_to_5", "light_readings"]


def daily_summary(readings: DataFrame) -> DataFrame:
    """The daily summary, the same expression for a stream or a batch."""
    return hourly_daily_summary(readings).select(*OUTPUT_COLUMNS)


def _holds_folders(spark: SparkSession, pattern: str) -> bool:
    """Whether the pattern names folders of part files rather than single files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return any(status.isDirectory() for status in found or [])


def start_rollup(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                 file_glob: str = "hourly_weather*.parquet", files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Start the streaming roll-up; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(HOURLY_WEATHER_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _holds_folders(spark, f"{source_dir}/{file_glob}"):
        stream = reader.parquet(f"{source_dir}/{file_glob}")
    else:
        stream = reader.option("pathGlobFilter", file_glob).parquet(source_dir)
    summary = daily_summary(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(table_path)

    writer = (summary.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest summary of every station and day."""
    keys, values = OUTPUT_COLUMNS[:2], OUTPUT_COLUMNS[2:]
    newest = spark.read.parquet(table_path).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("day"))
    return newest.select(*keys, "day.*")


def run_rollup(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
               file_glob: str = "hourly_weather*.parquet") -> DataFrame:
    """Process every reading available now, then return the daily table."""
    query = start_rollup(spark, source_dir, table_path, checkpoint_path, file_glob)
    query.awaitTermination()
    return read_rollup(spark, table_path)
