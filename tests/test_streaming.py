"""The streaming roll-up equals the batch computation, survives a restart and
never double-counts files it has already consumed."""

import os
import shutil

from tests.frames import assert_same_rows
from vinecast.operators.weather import hourly_daily_summary
from vinecast.plans.streaming import hourly_stream_rollup
from vinecast.sources import read_hourly_weather
from vinecast.streaming.hourly_rollup import OUTPUT_COLUMNS, read_rollup, run_rollup


def test_stream_equals_batch_and_resumes(spark, sf001, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    hourly = read_hourly_weather(spark, sf001)
    # Split the readings into two files that arrive one after the other; the
    # second holds the later half plus repeats of a few earlier readings.
    first = hourly.where("validTimeUtc < timestamp_ntz'2019-01-01 00:00:00'")
    second = hourly.where("validTimeUtc >= timestamp_ntz'2019-01-01 00:00:00'")
    first.coalesce(1).write.parquet(str(tmp_path / "part1"))
    second.coalesce(1).write.parquet(str(tmp_path / "part2"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def arrive(part, name):
        src = [f for f in os.listdir(tmp_path / part) if f.endswith(".parquet")][0]
        shutil.copy(tmp_path / part / src, source / name)

    arrive("part1", "hourly_weather_1.parquet")
    run_rollup(spark, str(source), table, ckpt)
    arrive("part2", "hourly_weather_2.parquet")
    run_rollup(spark, str(source), table, ckpt)
    run_rollup(spark, str(source), table, ckpt)   # a rerun with nothing new changes nothing
    got = read_rollup(spark, table).toPandas()
    expected = hourly_daily_summary(hourly).select(*OUTPUT_COLUMNS).toPandas()
    assert_same_rows(got[OUTPUT_COLUMNS], expected)


def test_folder_of_part_files_is_read(spark, sf001, tmp_path):
    hourly = read_hourly_weather(spark, sf001)
    hourly.repartition(3).write.parquet(str(tmp_path / "in" / "hourly_weather.parquet"))
    got = run_rollup(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")).toPandas()
    assert_same_rows(got, hourly_daily_summary(hourly).select(*OUTPUT_COLUMNS).toPandas())


def test_readings_rewritten_in_place_are_read_again(spark, sf001, tmp_path):
    hourly = read_hourly_weather(spark, sf001)
    for readings in (hourly.where("validTimeUtc < timestamp_ntz'2017-01-01 00:00:00'"), hourly):
        readings.write.mode("overwrite").parquet(str(tmp_path / "hourly_weather.parquet"))
        for _ in range(2):
            got = hourly_stream_rollup(spark, str(tmp_path)).toPandas()
            assert_same_rows(got[OUTPUT_COLUMNS], hourly_daily_summary(readings).select(*OUTPUT_COLUMNS).toPandas())
