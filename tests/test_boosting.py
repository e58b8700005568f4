"""Boosted trees: one job for the rounds of a small table, the trees that MLlib grows, and the same ones however many tasks share the rows."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from vinecast.operators import boosting
from vinecast.operators.models import ModelSpec


@pytest.fixture(scope="module")
def rows(spark):
    at = lambda seed: F.floor(F.rand(seed) * 40)
    return spark.range(0, 900, 1, 3).select(at(1).alias("a"), at(2).alias("b"), at(3).alias("c")).withColumn(
        "y", F.col("a") * 10 + F.when(F.col("b") > 20, F.col("c") * 7).otherwise(0.0) + F.rand(4)).localCheckpoint()


def boosted(rows, rounds=30, **options):
    model = ModelSpec([], ["a", "b", "c"], "boosting", {"rounds": rounds}, label="y", **options).fit(rows)
    return np.array([r.prediction for r in model.transform(rows).select("prediction").collect()])


def test_rounds_take_no_jobs_of_their_own(spark, rows):
    spark.sparkContext.setJobGroup("boosting", "fit")
    try:
        boosted(rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")) < 12


def test_predictions_are_those_of_mllib(rows):
    packed = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows)
    model = GBTRegressor(labelCol="y", maxIter=30, maxDepth=4, stepSize=0.05, maxBins=64).fit(packed)
    expected = [r.prediction for r in model.transform(packed).select("prediction").collect()]
    assert np.allclose(boosted(rows), expected, atol=1e-6)


def test_tasks_that_share_the_rows_grow_the_same_trees(rows, monkeypatch):
    weighted = rows.withColumn("w", F.when(F.col("a") > 20, 3.0).otherwise(1.0))
    alone = boosted(rows), boosted(weighted, weight="w")
    monkeypatch.setattr(boosting, "SMALL_TABLE", 300)
    assert np.allclose(alone[0], boosted(rows), atol=1e-6)
    assert np.allclose(alone[1], boosted(weighted, weight="w"), atol=1e-6)
    assert not np.allclose(*alone, atol=1e-3)


def test_a_quarter_million_rows_take_no_jobs_for_each_tree(spark):
    rows = spark.range(0, 250_000, 1, 4).select((F.col("id") % 50).alias("a"), (F.col("id") % 7).alias("b"), (F.col("id") % 3).alias("c"), (F.col("id") % 50 * 2.0).alias("y"))
    spark.sparkContext.setJobGroup("boosting-many", "fit")
    try:
        ModelSpec([], ["a", "b", "c"], "boosting", {"rounds": 8}, label="y").fit(rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting-many")) < 12
