"""Feature sets, replays and merged tables: fixed counts, and nothing that a forecast must not know."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vinecast.operators.components import fit_components, project
from vinecast.operators.impute import fill_element_means
from vinecast.operators.models import FittedModel
from vinecast.plans import backtests, diagnostics
from vinecast.plans.modeling import train_and_save
from vinecast.schema import HARVEST_COLUMNS
from vinecast.session import dataset_root
from vinecast.sources import latest_version, read_harvest, read_parts, replace_part, write_whole
from vinecast.sources.readers import read_table


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_gaps_in_arrays_take_group_then_overall_means(spark):
    rows = [(1, 2, [1.0, None, None]), (1, 1, [4.0, 6.0, None]), (1, 1, [None, None, None]), (2, 1, None)]
    found = fill_element_means(spark.createDataFrame(rows, "place int, n int, x array<double>"), "x", 3, "place", "n")
    assert rows_of(found) == [(1, 1, [2.0, 6.0, 0.0]), (1, 1, [4.0, 6.0, 0.0]), (1, 2, [1.0, 6.0, 0.0]), (2, 1, [2.0, 6.0, 0.0])]


@pytest.mark.parametrize("keep", [0.9, 2])
def test_components_project_rows_as_numpy_does(spark, keep):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((40, 3)) @ rng.standard_normal((3, 6)) * [1, 10, 100, 1, 5, 0] + [0, 3, 1e5, 1, 2, 7]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(99, None)], "id int, x array<double>")
    found = project(frame, "x", fit_components(frame.where("id < 30"), "x", keep), "scores").orderBy("id").collect()
    fit = x[:30, :5]
    z = (x[:, :5] - fit.mean(0)) / fit.std(0)
    values, axes = np.linalg.eigh(np.cov(z[:30].T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    count = keep if isinstance(keep, int) else int((np.cumsum(values) / values.sum() <= keep).sum()) + 1
    axes = axes[:, :count] * np.sign(np.take_along_axis(axes, np.abs(axes).argmax(0)[None], 0))[0, :count]
    assert np.allclose([r.scores for r in found[:40]], z @ axes, atol=1e-8) and found[40].scores is None


def test_constant_rows_have_no_components(spark):
    for rows in ([], [([1.0, 2.0],)], [([1.0, 2.0],)] * 3):
        assert fit_components(spark.createDataFrame(rows, "x array<double>"), "x", 0.9).count() == 0


def test_replaced_parts_leave_all_other_rows(spark, tmp_path):
    root = str(tmp_path / "table")
    table = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    write_whole(table, root, "k")
    for value in ("x", "y"):
        replace_part(spark.createDataFrame([(1, value)], "k int, v string"), root, "k", 1)
        assert rows_of(read_parts(spark, root, "k", ["k", "v"])) == [(1, value), (2, "c"), (None, "d")]


def test_season_harvest_changes_no_input_of_its_forecast(spark, sf001):
    harvest = read_harvest(spark, sf001)
    other = harvest.withColumn("produccion", F.when(F.col("campana") == 20, F.col("produccion") * 3 + 1).otherwise(F.col("produccion")))
    one_tree = {"trees": 1, "max_features": "all"}
    sides = [backtests.two_stage_rows(h, 20, **one_tree) for h in (harvest, other)]
    for before, after in zip(*sides):
        assert rows_of(before.drop("truth")) == rows_of(after.drop("truth"))
    assert rows_of(sides[0][1].select("truth")) != rows_of(sides[1][1].select("truth"))
    assert sides[0][1].where("produccion IS NOT NULL").count() == 0


def test_replay_ends_with_the_whole_panel(spark, sf001):
    for _ in range(2):
        scores = {r.season: r for r in backtests.season_replay(spark, sf001, trees=3, seasons=(21, 22)).collect()}
        assert rows_of(backtests.replayed_panel(spark, sf001)) == rows_of(read_harvest(spark, sf001))
    assert scores[21].forecast_rmse > 0 and scores[22].forecast_rmse is None and scores[22].baseline_rmse is None


def test_backfilling_writes_one_season_and_adds_no_rows(spark, sf001):
    train_and_save(spark, sf001, trees=3)
    first = diagnostics.backfill_target(spark, sf001)
    again = diagnostics.backfill_target(spark, sf001)
    raw = read_table(spark, sf001, "harvest")
    assert first.count() == again.count() == raw.count() and rows_of(first) == rows_of(again)
    assert {r.campana for r in again.where("predicted").select("campana").distinct().collect()} == {22}
    assert again.where("campana = 22 AND NOT predicted").count() == 0
    keys = ["campana", "id_finca", "variedad", "modo", "tipo", "color", "produccion"]
    assert rows_of(again.where("campana < 22").select(keys)) == rows_of(raw.where("campana < 22").select(keys))
    root = f"{dataset_root(spark, sf001)}/backfilled_panel"
    table = latest_version(spark, next(e.path for e in os.scandir(root)), "whole")
    assert os.listdir(f"{table.removeprefix('file:')}/parts") == ["22"]
    assert again.columns == [*HARVEST_COLUMNS, "predicted"]


def test_folds_do_not_depend_on_the_order_of_rows(spark, sf001, tmp_path):
    read_table(spark, sf001, "harvest").orderBy(F.rand(1)).repartition(3).write.parquet(str(tmp_path / "harvest.parquet"))
    columns = ["campana", "id_finca", "variedad", "modo", "produccion", "fold"]
    assert rows_of(diagnostics.shuffled_folds(spark, sf001).select(columns)) == rows_of(diagnostics.shuffled_folds(spark, str(tmp_path)).select(columns))
