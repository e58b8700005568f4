"""Linear fits against numpy, and the jobs built on them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from vinecast.operators.weather import gust_peak


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    a, b = rng.normal(5, 2, 200), rng.normal(-1, 30, 200)
    return pd.DataFrame({"a": a, "b": b, "both": a + b, "same": 4.0, "y": 3 * a - b + rng.normal(0, 1, 200)})


def test_gust_peak_skips_nulls(spark):
    fields = [f"MeanGustLocalDay{s}" for s in ("Avg", "Max", "Min")]
    df = spark.createDataFrame([(2020, 1, [1.0, None], [7.5, 2.0], [0.0, None]), (2020, 2, [None], [None], [None])],
                               "year int, id_estacion bigint, " + ", ".join(f"{f} array<double>" for f in fields))
    assert [r.GustDaySumMonth for r in gust_peak(df).orderBy("id_estacion").collect()] == [7.5, None]


def test_isolation_scores_do_not_depend_on_storage(spark):
    from vinecast.operators.isolation import fit_isolation_forest, isolation_scores
    df = spark.range(900).select((F.col("id") % 300).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"))
    df = df.union(spark.createDataFrame([(5000.0, -90.0)], df.schema))
    runs = [isolation_scores(df, fit_isolation_forest(rows, ["a", "b"], trees=20)).orderBy("a", "b").toPandas()
            for rows in (df, df.orderBy(F.desc("b")).repartition(3))]
    assert runs[0].equals(runs[1])
    assert runs[0]["iso_score"].idxmax() == runs[0]["a"].idxmax() and runs[0]["iso_score"].between(0, 1).all()


def test_leaderboard_ranks_models_by_their_mean_error(spark, sf001):
    from vinecast.plans import modeling
    names = ["group_mean_baseline", "linear_baseline", "linear_all_features"]
    board = modeling.model_leaderboard(spark, sf001, {n: modeling.COMPARED[n] for n in names}).toPandas()
    assert len(board) == 9 and board.groupby("season")["test_rows"].nunique().eq(1).all()
    means = board.groupby("model")["test_rmse"].mean()
    assert np.allclose(board["mean_test_rmse"], board["model"].map(means))
    assert (board["model"].map(means.rank()) == board["rank"]).all()
