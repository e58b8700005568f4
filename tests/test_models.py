"""Model invariants: finite predictions within the target range, stable after
save and load, and better than predicting the training mean."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vinecast.operators import models as M
from vinecast.operators import validation as V
from vinecast.plans.storage import enriched_rows
from vinecast.plans.weather import training_frame_of


@pytest.fixture(scope="module")
def frame(spark, sf01):
    return training_frame_of(enriched_rows(spark, sf01)).cache()


def test_forest_predictions_are_finite_and_in_range(frame):
    train, test = frame.where("campana < 21"), frame.where("campana = 21")
    model = M.final_forest(trees=30).fit(train)
    preds = model.transform(test)
    lo, hi = train.agg(F.min("produccion"), F.max("produccion")).first()
    got = [r.prediction for r in preds.select("prediction").collect()]
    assert len(got) == test.count()
    assert all(p is not None and math.isfinite(p) and lo - 1e-9 <= p <= hi + 1e-9 for p in got)


def test_forest_beats_training_mean(frame):
    train, test = frame.where("campana < 21"), frame.where("campana = 21")
    model = M.final_forest(trees=30).fit(train)
    forest_rmse = model.transform(test).agg(V.rmse()).first()[0]
    mean = train.agg(F.avg("produccion")).first()[0]
    mean_rmse = test.agg(F.sqrt(F.avg((F.col("produccion") - F.lit(mean)) ** 2))).first()[0]
    assert forest_rmse < mean_rmse


def test_save_and_load_give_equal_predictions(spark, frame, tmp_path):
    train, test = frame.where("campana < 21"), frame.where("campana = 21")
    model = M.final_forest(trees=10).fit(train)
    path = str(tmp_path / "model")
    model.save(path)
    loaded = M.FittedModel.load(spark, path)
    key = ["id_finca", "variedad", "modo", "tipo", "color", "superficie", "produccion"]
    a = sorted(tuple(r) for r in model.transform(test).select(*key, "prediction").collect())
    b = sorted(tuple(r) for r in loaded.transform(test).select(*key, "prediction").collect())
    assert a == b


def test_inputs_leave_row_columns_untouched(spark):
    rows = [(float(i), None if i % 3 == 0 else float(i * 2)) for i in range(30)]
    df = spark.createDataFrame(rows, "x double, y double")
    spec = M.ModelSpec([], ["y"], "forest", {"trees": 5}, label="x")
    out = spec.fit(df).transform(df)
    assert out.where("y is null").count() == 10
    assert dict(out.dtypes)["y"] == "double"


def test_unseen_categories_still_score(spark, frame):
    train = frame.where("campana < 20")
    test = frame.where("campana = 21").withColumn("id_finca", F.lit(-12345).cast("bigint"))
    preds = M.final_forest(trees=10).fit(train).transform(test)
    assert preds.where(F.col("prediction").isNull()).count() == 0


def test_importances_sum_to_one(frame):
    model = M.final_forest(trees=10).fit(frame)
    imps = model.importances()
    assert abs(sum(v for _, v in imps) - 1.0) < 1e-6
    assert all(v >= 0 for _, v in imps)
    assert len({n for n, _ in imps}) == len(imps)


def test_few_training_rows_are_fitted_in_few_tasks(spark, monkeypatch):
    tasks, fit = [], M.Pipeline.fit
    monkeypatch.setattr(M.Pipeline, "fit", lambda self, rows: tasks.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    rows = spark.range(0, 60, 1, 8).select(F.col("id").alias("x"), (F.col("id") * 2.0).alias("y"))
    for most, expected in ((20_000, 1), (20, 3)):
        monkeypatch.setattr(M, "ROWS_PER_TASK", most)
        M.ModelSpec([], ["x"], "forest", {"trees": 2}, label="y").fit(rows)
        assert tasks.pop() == expected


def test_forest_tasks_side_by_side_fit_into_one_executor(spark):
    assert 4 * M.make_regressor("forest", {}, "y", None).getMaxMemoryInMB() <= 1024


def test_seed_ensemble_keeps_predictions_not_forests(spark, sf001, capsys):
    from vinecast.plans.modeling import holdout, seed_ensemble
    out = seed_ensemble(spark, sf001, runs=3, trees=2)
    out.explain()
    assert "UDF" not in capsys.readouterr().out
    train, test = holdout(spark, sf001)
    lo, hi = train.agg(F.min("produccion"), F.max("produccion")).first()
    rows = out.collect()
    assert len(rows) == test.count()
    assert all(lo - 1e-6 <= r.prediction <= hi + 1e-6 and r.prediction_std >= 0 for r in rows)
    assert any(r.prediction_std > 0 for r in rows)


def test_stacked_forecast_scores_every_test_row(spark, sf001):
    from vinecast.plans.modeling import stacked_forecast
    out = stacked_forecast(spark, sf001, rounds=5).toPandas()
    assert len(out) > 0
    assert out["prediction"].notna().all()
    assert np.isfinite(out["prediction"]).all()


def test_stack_weights_state_the_blend(spark, sf001):
    from vinecast.plans.modeling import BASE_MODELS, stacked_forecast_weights
    out = stacked_forecast_weights(spark, sf001, folds=2, rounds=2).toPandas()
    assert list(out["term"]) == [*BASE_MODELS, "intercept"]
    assert np.isfinite(out["weight"]).all() and out["penalty"].nunique() == 1
