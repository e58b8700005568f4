"""Training, backtesting, scoring and the model-variant jobs.

The enriched rows are stored once per state of the input, before any fold loop,
so each fit starts from a written table instead of recomputing the feature plans.
Each fit is distributed by Spark; only fold scores (a few numbers) return to
the driver.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinecast.operators import models as M
from vinecast.operators import validation as V
from vinecast.operators.encoders import fit_ordered_target
from vinecast.operators.grown_tree import grown_tree_predictions
from vinecast.operators.linear import least_squares, ridge
from vinecast.operators.neighbours import knn_mean
from vinecast.operators.panel import HARVEST_FEATURES
from vinecast.operators.weather import enrich_with_weather as enrich_op
from vinecast.plans.panel import labelled_panel
from vinecast.plans.storage import FEATURE_TABLES, current, enriched_rows
from vinecast.plans.weather import training_frame_of
from vinecast.schema import CATEGORICAL_COLUMNS, FORECAST_KEYS, PREDICTION_ID_COLUMNS, STORED_COLUMNS
from vinecast.session import dataset_root, reliable_checkpoint, run_concurrently, run_root, stage
from vinecast.sources import export_forecast, latest_version, new_version, read_forecast_file, write_features, write_version
from vinecast.sources.readers import read_daily_weather_text, read_harvest_text, read_hourly_weather_text
from vinecast.sources.writers import sort_forecast

log = logging.getLogger("vinecast")

BACKTEST_FOLDS = [19, 20, 21]
NUMERIC_FEATURES = ["altitud", "superficie", "campana"] + [c for c in HARVEST_FEATURES
                                                            if c not in CATEGORICAL_COLUMNS]


def score_fold(spec: M.ModelSpec, frame: DataFrame, k: int) -> tuple:
    """Fit on seasons < k, score seasons < k and season k."""
    return score_sides(spec, *split_at(frame, k), k)


def score_sides(spec: M.ModelSpec, train: DataFrame, test: DataFrame, k: int) -> tuple:
    model = spec.fit(train)
    tr = model.transform(train).agg(F.count(F.lit(1)).alias("n"), V.rmse().alias("r")).first()
    te = model.transform(test).agg(F.count(F.lit(1)).alias("n"), V.rmse().alias("r")).first()
    log.info("fold %s: train rmse %s, test rmse %s", k, tr.r, te.r)
    return (k, tr.n, te.n, tr.r, te.r)


def backtest(spec: M.ModelSpec, frame: DataFrame, folds=BACKTEST_FOLDS) -> list[tuple]:
    """Walk-forward: for each fold k fit on seasons < k, score season k."""
    return run_concurrently([lambda k=k: score_fold(spec, frame, k) for k in folds])


def fit_and_backtest(spec: M.ModelSpec, frame: DataFrame) -> tuple[list[tuple], M.FittedModel]:
    """The scores of all folds and the model fitted on the whole frame, side by side."""
    *scores, model = run_concurrently([lambda k=k: score_fold(spec, frame, k) for k in BACKTEST_FOLDS]
                                      + [lambda: spec.fit(frame)])
    return scores, model


def _models(spark: SparkSession, data_dir: str, name: str = "final_forest") -> str:
    return f"{dataset_root(spark, data_dir)}/models/{name}"


def train_and_save(spark: SparkSession, data_dir: str, trees: int = 200, depth: int = 12, bins: int = 32,
                   model_path: str | None = None) -> DataFrame:
    """Walk-forward backtest of the final forest on seasons 19-21, then a refit on seasons 14-21.

    The refitted model is saved to ``model_path``, which must be new, or as the
    newest version of the dataset's model. Returns the fold scores.
    """
    frame = training_frame_of(enriched_rows(spark, data_dir))
    scores, model = fit_and_backtest(M.final_forest(trees=trees, max_depth=depth, max_bins=bins), frame)
    model.save(model_path or new_version(_models(spark, data_dir)))
    return spark.createDataFrame(
        scores, "season int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double")


def saved_model(spark: SparkSession, data_dir: str) -> M.FittedModel:
    """The newest model saved by :func:`train_and_save`, in whichever session; trained first if there is none."""
    if not latest_version(spark, _models(spark, data_dir), "meta"):
        train_and_save(spark, data_dir)
    return M.FittedModel.load(spark, latest_version(spark, _models(spark, data_dir), "meta"))


def write_forecast(model: M.FittedModel, rows: DataFrame, path: str) -> DataFrame:
    """Score ``rows``, write the forecast file to ``path`` and return its sorted rows."""
    export_forecast(model.transform(rows).select(*FORECAST_KEYS, F.col("prediction").alias("produccion")), path)
    return sort_forecast(read_forecast_file(rows.sparkSession, path))


def score_season(spark: SparkSession, data_dir: str, season: int = 22, model_path: str | None = None,
                 forecast_path: str | None = None) -> DataFrame:
    """The season's forecast from the saved model, written as the submission file."""
    model = M.FittedModel.load(spark, model_path) if model_path else saved_model(spark, data_dir)
    rows = enriched_rows(spark, data_dir).where(F.col("campana") == season)
    return write_forecast(model, rows, forecast_path or new_version(f"{dataset_root(spark, data_dir)}/forecast"))


def forecast_end_to_end(spark: SparkSession, data_dir: str, season: int = 22, trees: int = 200) -> DataFrame:
    """Raw inputs to the season forecast in one run, logging the backtest on the way."""
    enriched = enriched_rows(spark, data_dir)
    _, model = fit_and_backtest(M.final_forest(trees=trees), training_frame_of(enriched))
    return write_forecast(model, enriched.where(F.col("campana") == season), f"{run_root(spark)}/forecast")


def forecast_from_files(spark: SparkSession, inputs: dict[str, str], features: dict[str, str], model_path: str,
                        forecast_path: str, season: int = 22, trees: int = 200) -> DataFrame:
    """From three pipe-delimited text deliveries to the season's forecast file, whose rows are returned.

    ``inputs`` gives the paths of ``harvest``, ``daily_weather`` and
    ``hourly_weather``, ``features`` those that the three feature tables are
    written to, by table name. All output paths must be new.
    """
    read = {"harvest": read_harvest_text, "daily_weather": read_daily_weather_text,
            "hourly_weather": read_hourly_weather_text}
    tables = [write_features(build(read[source](spark, inputs[source], line_breaks=True)), names, features[name])
              for name, (source, build, names) in FEATURE_TABLES.items()]
    enriched = stage(enrich_op(*tables), f"{run_root(spark)}/enriched")
    _, model = fit_and_backtest(M.final_forest(trees=trees), training_frame_of(enriched))
    model.save(model_path)
    return write_forecast(M.FittedModel.load(spark, model_path), enriched.where(F.col("campana") == season), forecast_path)


# ---------------------------------------------------------------------------
# model variants scored on one held-out season


def holdout(spark: SparkSession, data_dir: str, test_season: int = 21):
    return split_at(training_frame_of(enriched_rows(spark, data_dir)), test_season)


def split_at(frame: DataFrame, test_season: int) -> tuple[DataFrame, DataFrame]:
    return frame.where(F.col("campana") < test_season), frame.where(F.col("campana") == test_season)


def _predictions(scored: DataFrame) -> DataFrame:
    return scored.select(*PREDICTION_ID_COLUMNS, "prediction")


def subsampled_forest(spark: SparkSession, data_dir: str, test_season: int = 21) -> DataFrame:
    train, test = holdout(spark, data_dir, test_season)
    return _predictions(M.subsampled_forest_spec().fit(train).transform(test))


def boosted_forecast(spark: SparkSession, data_dir: str, test_season: int = 21, rounds: int = 500,
                     depth: int = 4, learning_rate: float = 0.05) -> DataFrame:
    train, test = holdout(spark, data_dir, test_season)
    spec = M.boosted_spec(NUMERIC_FEATURES, rounds=rounds, depth=depth, learning_rate=learning_rate)
    return _predictions(spec.fit(train).transform(test))


def tree_forecast(spark: SparkSession, data_dir: str, test_season: int = 21) -> DataFrame:
    """One regression tree grown until every leaf is pure or holds equal inputs."""
    spec, (train, test) = M.tree_spec().encoded(*holdout(spark, data_dir, test_season))
    numbers = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(M.FILL)) for c in spec.columns])
    inputs = F.concat(numbers, *[F.col(a).cast("array<double>") for a in spec.arrays])
    return _predictions(grown_tree_predictions(train, test, inputs, "produccion"))


def linear_baseline(spark: SparkSession, data_dir: str, test_season: int = 21,
                    all_features: bool = False) -> DataFrame:
    """Least-squares line of harvest on area, or on all panel features."""
    if all_features:
        return linear_all_features(spark, data_dir, test_season)
    train, test = split_at(labelled_panel(spark, data_dir), test_season)
    fit = train.where(F.col("produccion").isNotNull() & F.col("superficie").isNotNull())
    coef = fit.agg(F.regr_slope("produccion", "superficie").alias("slope"),
                   F.regr_intercept("produccion", "superficie").alias("intercept"),
                   F.avg("produccion").alias("mean"))
    pred = F.when(F.col("superficie").isNull(), F.lit(None)).when(
        F.col("slope").isNull(), F.col("mean")).otherwise(F.col("intercept") + F.col("slope") * F.col("superficie"))
    return test.crossJoin(F.broadcast(coef)).withColumn("prediction", pred.cast("double")) \
        .select(*PREDICTION_ID_COLUMNS, "prediction")


def linear_all_features(spark: SparkSession, data_dir: str, test_season: int = 21) -> DataFrame:
    """Least-squares forecast from all panel features: the linear yardstick for the tree models."""
    train, test = split_at(training_frame_of(current(spark, data_dir, "harvest_features")), test_season)
    steps = run_concurrently([lambda c=c: fit_ordered_target(train, c) for c in M.CATEGORICAL])
    for step in steps:
        train, test = step.transform(train), step.transform(test)
    line = least_squares(reliable_checkpoint(train), [s.output for s in steps] + NUMERIC_FEATURES, "produccion")
    return _predictions(test.withColumn("prediction", line))


def group_mean_baseline(spark: SparkSession, data_dir: str, test_season: int = 21,
                        group=("id_finca", "variedad", "modo")) -> DataFrame:
    """Mean past harvest of the row's group, or the overall training mean."""
    train, test = split_at(labelled_panel(spark, data_dir), test_season)
    return group_mean_predictions(train, test, list(group))


def group_mean_predictions(train: DataFrame, test: DataFrame, group: list[str]) -> DataFrame:
    means = train.groupBy(*group).agg(F.avg("produccion").alias("_gm"))
    overall = train.agg(F.avg("produccion").alias("_om"))
    out = test.join(means, group, "left").crossJoin(F.broadcast(overall))
    return out.withColumn("prediction", F.coalesce("_gm", "_om")).select(*PREDICTION_ID_COLUMNS, "prediction")


def seed_ensemble(spark: SparkSession, data_dir: str, test_season: int = 21, runs: int = 10,
                  trees: int = 200) -> DataFrame:
    """Mean and population spread of ``runs`` forests with seeds 42 x (1 + i).

    Each forest's predictions are stored and the forest let go, so the driver never holds more than two.
    """
    train, test = holdout(spark, data_dir, test_season)
    spec, (train, test) = M.final_forest(trees=trees).encoded(train, test.withColumn("_sid", F.monotonically_increasing_id()))

    def predicted(i: int) -> DataFrame:
        model = spec.with_params(seed=42 * (1 + i)).fit(train)
        return stage(model.transform(test).select("_sid", "prediction"), f"{run_root(spark)}/seed")

    found = reduce(DataFrame.unionByName, run_concurrently([lambda i=i: predicted(i) for i in range(runs)], workers=2))
    spread = found.groupBy("_sid").agg(F.avg("prediction").alias("prediction"), F.stddev_pop("prediction").alias("prediction_std"))
    return test.join(spread, "_sid").select(*PREDICTION_ID_COLUMNS, "prediction", "prediction_std")


def recency_weighted_fit(spark: SparkSession, data_dir: str, test_season: int = 21, cutoff: int = 20,
                         preset: str = "cutoff", trees: int = 200) -> DataFrame:
    """The final forest with old seasons down-weighted (0.1 before ``cutoff``, or campana / 22)."""
    train, test = holdout(spark, data_dir, test_season)
    w = (F.when(F.col("campana") < cutoff, 0.1).otherwise(1.0) if preset == "cutoff"
         else F.col("campana") / 22.0)
    spec = M.final_forest(trees=trees)
    spec.weight = "_weight"
    model = spec.fit(train.withColumn("_weight", w.cast("double")))
    return _predictions(model.transform(test))


def transformed_target(spark: SparkSession, data_dir: str, test_season: int = 21, transform: str = "log1p",
                       trees: int = 200) -> DataFrame:
    """The final forest fitted on ln(1 + harvest) or on harvest per hectare, converted back."""
    train, test = holdout(spark, data_dir, test_season)
    if transform == "log1p":
        fit = train.where(F.col("produccion") >= 0).withColumn("_t", F.log1p("produccion"))
        back = lambda p: F.greatest(F.expm1(p), F.lit(0.0))
    elif transform == "per_hectare":
        fit = train.where(F.col("superficie") > 0).withColumn("_t", F.col("produccion") / F.col("superficie"))
        back = lambda p: F.greatest(p * F.col("superficie"), F.lit(0.0))
    else:
        raise ValueError(f"transform must be 'log1p' or 'per_hectare', not {transform!r}")
    spec = M.final_forest(trees=trees)
    spec.label = "_t"
    scored = spec.fit(fit).transform(test, output="_p")
    return scored.withColumn("prediction", back(F.col("_p"))).select(*PREDICTION_ID_COLUMNS, "prediction")


def segmented_forecast(spark: SparkSession, data_dir: str, test_season: int = 21, trees: int = 200) -> DataFrame:
    """One final forest per area class (three equal-frequency bins of area).

    Test rows of a class without training rows go to the nearest class that has a model.
    """
    from vinecast.operators.encoders import fit_quantile_bins
    train, test = holdout(spark, data_dir, test_season)
    bins = fit_quantile_bins(train, "superficie", bins=3, output="_segment")
    middle = max(0, (len(bins.params["edges"]) - 2) // 2)
    seg = lambda df: bins.transform(df).withColumn("_segment", F.coalesce("_segment", F.lit(middle)))
    train_s, test_s = seg(train), seg(test)
    trained = sorted(int(r[0]) for r in train_s.select("_segment").distinct().collect())
    nearest = {s: min(trained, key=lambda t: (abs(t - s), t)) for s in range(max(1, len(bins.params["edges"]) - 1))}
    parts = [_predictions(M.final_forest(trees=trees).fit(train_s.where(F.col("_segment") == s))
                          .transform(test_s.where(F.col("_segment").isin([c for c, t in nearest.items() if t == s]))))
             for s in trained]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grid_search(spark: SparkSession, data_dir: str, trees=(100, 200), min_leaf=(1, 3, 5)) -> DataFrame:
    """Walk-forward mean test RMSE of each forest setting; the best is refitted and saved."""
    frame = training_frame_of(enriched_rows(spark, data_dir))
    combos = [(t, m) for t in trees for m in min_leaf]
    # Encoders do not depend on the forest's settings, so each fold is encoded once.
    folds = run_concurrently([lambda k=k: (k, M.final_forest().encoded(*split_at(frame, k))) for k in BACKTEST_FOLDS])
    results = run_concurrently([lambda t=t, m=m, k=k, spec=spec, sides=sides: score_sides(spec.with_params(trees=t, min_leaf=m), *sides, k)
                                for t, m in combos for k, (spec, sides) in folds])
    rows = []
    for i, (t, m) in enumerate(combos):
        scores = results[i * len(BACKTEST_FOLDS):(i + 1) * len(BACKTEST_FOLDS)]
        rows.append((f"min_leaf={m},trees={t}", sum(s[4] for s in scores) / len(scores), t, m))
    rows.sort(key=lambda r: (r[1], r[0]))
    best = rows[0]
    M.final_forest(trees=best[2], min_leaf=best[3]).fit(frame).save(new_version(_models(spark, data_dir, "grid_best")))
    return spark.createDataFrame([(r[0], r[1], i + 1) for i, r in enumerate(rows)],
                                 "params string, mean_test_rmse double, rank int")


def feature_importance(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Impurity importances of the saved final forest's inputs, top ``top``."""
    model = saved_model(spark, data_dir)
    imps = sorted(model.importances(), key=lambda x: (-x[1], x[0]))[:top]
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(imps)],
                                 "feature string, importance double, rank int")


def knn_forecast(spark: SparkSession, data_dir: str, test_season: int = 21, k: int = 10) -> DataFrame:
    """Mean harvest of each test row's k nearest training rows: ordered target
    codes of the eight categoricals plus the numeric panel features, unscaled."""
    train, test = holdout(spark, data_dir, test_season)
    steps = [fit_ordered_target(train, c) for c in M.CATEGORICAL]
    enc_train, enc_test = train, test.withColumn("_qid", F.monotonically_increasing_id())
    for s in steps:
        enc_train, enc_test = s.transform(enc_train), s.transform(enc_test)
    enc_test = reliable_checkpoint(enc_test)
    features = [s.output for s in steps] + NUMERIC_FEATURES
    preds = knn_mean(enc_train, enc_test, features, "produccion", "_qid", k=k)
    return enc_test.join(preds, "_qid", "left").select(*PREDICTION_ID_COLUMNS, "prediction")


RIDGE_PENALTIES = [0.1, 1.0, 10.0]
BASE_MODELS = ["knn_forecast", "boosted_forecast"]


def fit_stack(spark: SparkSession, data_dir: str, test_season: int = 21, folds: int = 5, seed: int = 42,
              rounds: int = 500, with_test: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """The out-of-fold predictions of both base models for the training rows, and their predictions for the test rows.

    Each fold is predicted by models fitted on the others; the test rows by
    models fitted on all training rows, or not at all without ``with_test``.
    """
    train, test = holdout(spark, data_dir, test_season)
    train = reliable_checkpoint(train.withColumn("_sid", F.monotonically_increasing_id()).withColumn(
        "_fold", F.floor(V.hashed_unit(STORED_COLUMNS, seed) * folds).cast("int")))
    test = reliable_checkpoint(test.withColumn("_sid", F.monotonically_increasing_id()))
    boost = M.boosted_spec(NUMERIC_FEATURES, rounds=rounds)

    def by_neighbours(fit_rows: DataFrame, rows: DataFrame) -> DataFrame:
        steps = [fit_ordered_target(fit_rows, c) for c in M.CATEGORICAL]
        for s in steps:
            fit_rows, rows = s.transform(fit_rows), s.transform(rows)
        feats = [s.output for s in steps] + NUMERIC_FEATURES
        return knn_mean(fit_rows, rows, feats, "produccion", "_sid").withColumnRenamed("prediction", "knn_forecast")

    def by_boosting(fit_rows: DataFrame, rows: DataFrame) -> DataFrame:
        return boost.fit(fit_rows).transform(rows, output="boosted_forecast").select("_sid", "boosted_forecast")

    parts = [(train.where(F.col("_fold") != f), train.where(F.col("_fold") == f)) for f in range(folds)]
    parts += [(train, test)] if with_test else []
    done = run_concurrently([lambda p=p, m=m: stage(m(*p), f"{run_root(spark)}/base")
                             for p in parts for m in (by_neighbours, by_boosting)])
    scored = [rows.join(done[2 * i], "_sid").join(done[2 * i + 1], "_sid") for i, (_, rows) in enumerate(parts)]
    held_out = reduce(DataFrame.unionByName, scored[:folds])
    return (write_version(held_out.select(*PREDICTION_ID_COLUMNS, *BASE_MODELS),
                          f"{dataset_root(spark, data_dir)}/stack_training"), scored[folds] if with_test else None)


def _blend(held_out: DataFrame) -> tuple[list[float], float, float]:
    return ridge(held_out.where(F.col("produccion").isNotNull()), BASE_MODELS, "produccion", RIDGE_PENALTIES)


def stacked_forecast(spark: SparkSession, data_dir: str, test_season: int = 21, folds: int = 5,
                     seed: int = 42, rounds: int = 500) -> DataFrame:
    """Ridge blend of the neighbour and boosting forecasts, fitted on their out-of-fold predictions."""
    held_out, test = fit_stack(spark, data_dir, test_season, folds, seed, rounds)
    weights, intercept, _ = _blend(held_out)
    blend = sum((F.lit(w) * F.col(m) for w, m in zip(weights, BASE_MODELS)), F.lit(intercept))
    return _predictions(test.withColumn("prediction", blend))


def stacked_forecast_weights(spark: SparkSession, data_dir: str, test_season: int = 21, folds: int = 5,
                             seed: int = 42, rounds: int = 500) -> DataFrame:
    """The stack's blend weights, intercept and penalty, so that the blend can be checked without its base models."""
    held_out, _ = fit_stack(spark, data_dir, test_season, folds, seed, rounds, with_test=False)
    weights, intercept, penalty = _blend(held_out)
    return spark.createDataFrame([(t, w, penalty) for t, w in zip([*BASE_MODELS, "intercept"], [*weights, intercept])],
                                 "term string, weight double, penalty double")


def final_forest_forecast(spark: SparkSession, data_dir: str, test_season: int = 21) -> DataFrame:
    """The forecast model, fitted on the seasons before ``test_season``."""
    train, test = holdout(spark, data_dir, test_season)
    return _predictions(M.final_forest().fit(train).transform(test))


#: The models compared by default; any job that takes ``test_season`` can be compared.
COMPARED = {
    "final_forest": final_forest_forecast, "group_mean_baseline": group_mean_baseline,
    "linear_baseline": linear_baseline, "linear_all_features": linear_all_features, "tree_forecast": tree_forecast,
    "knn_forecast": knn_forecast, "boosted_forecast": boosted_forecast, "subsampled_forest": subsampled_forest,
}


def model_leaderboard(spark: SparkSession, data_dir: str, models: dict = COMPARED) -> DataFrame:
    """Every model's walk-forward scores on the same seasons, ranked by their mean."""
    enriched_rows(spark, data_dir)

    def score(name: str, season: int) -> tuple:
        found = V.forecast_metrics(models[name](spark, data_dir, test_season=season)).first()
        return name, season, found.n, found.rmse, found.mape

    scores = spark.createDataFrame(run_concurrently([lambda n=n, k=k: score(n, k) for n in models for k in BACKTEST_FOLDS]),
                                   "model string, season int, test_rows bigint, test_rmse double, test_mape double")
    means = scores.groupBy("model").agg(F.avg("test_rmse").alias("mean_test_rmse"))
    ranked = means.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_test_rmse").asc_nulls_last(), "model")))
    return scores.join(ranked, "model")
