"""Stored tables and models outlive the session that wrote them and follow their input."""

import os
import shutil

import pytest

from tests.frames import assert_same_rows
from vinecast.plans import modeling, weather
from vinecast.plans.storage import current
from vinecast.schema import FORECAST_KEYS
from vinecast.session import dataset_root
from vinecast.sources import latest_version, new_version, read_forecast_file, write_version


@pytest.fixture
def own_data(sf001, tmp_path):
    """A copy of the tables that a test may change."""
    for name in ("harvest", "daily_weather", "hourly_weather", "prior_forecast"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_earlier_result_reads_after_a_rerun(spark, own_data):
    first = weather.daily_weather_features(spark, own_data)
    rows = first.count()
    weather.daily_weather_features(spark, own_data)
    assert first.count() == rows and len(first.toPandas()) == rows


def test_unfinished_version_is_not_read(spark, tmp_path):
    root = str(tmp_path / "table")
    write_version(spark.range(3), root)
    os.makedirs(new_version(root))
    assert spark.read.parquet(latest_version(spark, root)).count() == 3
    assert latest_version(spark, str(tmp_path / "none")) is None


def test_features_follow_changed_input(spark, own_data):
    before = current(spark, own_data, "harvest_features")
    assert current(spark, own_data, "harvest_features").inputFiles() == before.inputFiles()
    harvest = spark.read.parquet(f"{own_data}/harvest.parquet")
    # A made-up farm for the test.
    more = harvest.limit(1).selectExpr(*[f"cast(-5 as bigint) {c}" if c == "id_finca" else c for c in harvest.columns])
    harvest.unionByName(more).toPandas().to_parquet(f"{own_data}/harvest.parquet")
    after = current(spark, own_data, "harvest_features")
    assert after.count() == before.count() + 1
    assert after.where("id_finca = -5").count() == 1


def test_remote_paths_have_one_folder(spark, monkeypatch, tmp_path):
    here = dataset_root(spark, "s3a://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert dataset_root(spark, "s3a://bucket/tables/") == here


def test_saved_model_scores_without_training(spark, own_data, monkeypatch):
    scores = modeling.train_and_save(spark, own_data, trees=5).toPandas()
    assert list(scores["season"]) == [19, 20, 21] and (scores["test_rmse"] > 0).all()
    monkeypatch.setattr(modeling, "train_and_save", None)
    first = modeling.score_season(spark, own_data).toPandas()
    again = modeling.score_season(spark, own_data, forecast_path=f"{own_data}/forecast").toPandas()
    assert_same_rows(again, first, ordered=True)
    assert_same_rows(read_forecast_file(spark, f"{own_data}/forecast").toPandas(), first)
    assert len(first) == spark.read.parquet(f"{own_data}/harvest.parquet").where("campana = 22").count()
    assert first[FORECAST_KEYS].equals(first[FORECAST_KEYS].sort_values(FORECAST_KEYS, ignore_index=True))
    scored = modeling.saved_model(spark, own_data).importances()
    assert abs(sum(share for _, share in scored) - 1) < 1e-6
