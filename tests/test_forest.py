"""The forest's fit: few jobs however deep the trees are, and the same quality where many tasks share a node."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vinecast.operators import forest
from vinecast.operators.models import ModelSpec


@pytest.fixture(scope="module")
def rows(spark):
    at = lambda seed: F.floor(F.rand(seed) * 100)
    return spark.range(0, 3000, 1, 3).select(at(1).alias("a"), at(2).alias("b"), at(3).alias("c")).withColumn(
        "y", F.col("a") * 10 + F.when(F.col("b") > 50, 500.0).otherwise(0.0)).localCheckpoint()


def test_deep_trees_take_few_jobs(spark, rows):
    spark.sparkContext.setJobGroup("deep-forest", "fit")
    try:
        ModelSpec([], ["a", "b", "c"], "forest", {"trees": 5}, label="y").fit(rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("deep-forest")) < 12


@pytest.mark.parametrize("small", [20_000, 200])
def test_nodes_split_by_all_tasks_or_one_predict_alike(rows, monkeypatch, small):
    monkeypatch.setattr(forest, "SMALL_NODE", small)
    model = ModelSpec([], ["a", "b", "c"], "forest", {"trees": 20, "max_features": "all"}, label="y").fit(rows)
    found = model.transform(rows).select("y", "prediction").toPandas()
    assert np.sqrt(np.mean((found["y"] - found["prediction"]) ** 2)) < 15
    gains = dict(model.importances())
    assert gains["c"] < 0.01 and gains["a"] > 0.3 and gains["b"] > 0.3


def test_few_values_are_all_told_apart():
    assert list(forest.bin_edges([0.0] * 990 + [1.0, 5.0], 32)) == [0.5, 3.0]
    assert len(forest.bin_edges([-1.0] * 500 + list(range(500)), 32)) >= 15


def test_weights_move_the_leaf_means(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 1.0), (0.0, 10.0, 9.0)] * 50, "x double, y double, w double")
    model = ModelSpec([], ["x"], "forest", {"trees": 50}, label="y", weight="w").fit(rows)
    assert abs(model.transform(rows).first().prediction - 9.0) < 0.3


def test_many_rows_are_not_copied_for_every_tree(spark):
    """A table of 45,000 rows is grown tree by tree in few jobs, none of which splits its upper nodes."""
    rows = spark.range(0, 45_000, 1, 4).select((F.col("id") % 97).alias("a"), (F.col("id") % 89).alias("b"), (F.col("id") % 97 * 3.0).alias("y")).localCheckpoint()
    spark.sparkContext.setJobGroup("many-rows", "fit")
    try:
        model = ModelSpec([], ["a", "b"], "forest", {"trees": 8, "max_features": "all"}, label="y").fit(rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-rows")) < 10
    found = model.transform(rows).select("y", "prediction").toPandas()
    assert np.sqrt(np.mean((found["y"] - found["prediction"]) ** 2)) < 5


@pytest.mark.parametrize("small", [20_000, 2])
def test_equal_labels_are_predicted_as_they_are(spark, monkeypatch, small):
    monkeypatch.setattr(forest, "SMALL_NODE", small)
    rows = spark.createDataFrame([(float(i), 7.0) for i in range(3)], "x double, y double")
    model = ModelSpec([], ["x"], "forest", {"trees": 30}, label="y").fit(rows)
    assert {round(r.prediction, 9) for r in model.transform(rows).collect()} == {7.0}
