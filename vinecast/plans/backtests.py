"""Backtests that rebuild features and areas as they were known before each season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.operators import impute, panel
from vinecast.operators import models as M
from vinecast.operators import validation as V
from vinecast.plans.modeling import BACKTEST_FOLDS
from vinecast.schema import FORECAST_KEYS, HARVEST_COLUMNS, PLOT_KEYS
from vinecast.session import dataset_root, reliable_checkpoint, run_concurrently
from vinecast.sources import new_version, read_harvest, read_parts, replace_part, write_version, write_whole

AREA_INPUTS = ["campana", "id_finca", "id_zona", "id_estacion", "altitud", "variedad", "modo", "tipo", "color", "produccion"]
WINDOW_YIELDS = [f"{group}_{stat}_{window}" for window in ("year", "hist") for group in ("prod_he", "prod_he_var") for stat in ("mean", "std")]
#: The first season whose rows the two-stage model learns from.
FIRST_SEASON = 17


def two_stage_rows(harvest: DataFrame, season: int, **area_forest) -> tuple[DataFrame, DataFrame]:
    """Training rows of the seasons before ``season`` and test rows of it, with all inputs of the second stage.

    Unknown training areas are predicted by a forest fitted on the known areas of all
    other seasons. An unknown test area takes the plot's mean known area of that season,
    else -1. The test rows' harvest is moved to ``truth`` before any feature is
    computed, so no input can depend on it.
    """
    rows = impute.clean_panel(harvest, fill_area=False).where(F.col("produccion").isNotNull() & F.col("campana").between(14, 21))
    rows = reliable_checkpoint(rows.withColumn("area_known", F.col("superficie").isNotNull()))
    known = rows.where(F.col("area_known") & (F.col("campana") != season))
    areas = M.ModelSpec([], AREA_INPUTS, "forest", {"trees": 50, "min_leaf": 1, "max_features": "onethird", **area_forest}, label="superficie").fit(known)
    train = areas.transform(rows.where(F.col("campana").between(FIRST_SEASON, season - 1)), output="_area")
    train = train.withColumn("superficie", F.coalesce("superficie", "_area")).drop("_area").withColumn("truth", F.col("produccion"))
    test = rows.where(F.col("campana") == season).withColumn("truth", F.col("produccion")).withColumn("produccion", F.lit(None).cast("double"))
    test = impute.fill_constant(impute.fill_group_mean(test, ["superficie"], PLOT_KEYS), ["superficie"], -1.0)
    both = reliable_checkpoint(train.unionByName(test))
    for window in ("previous", "prior"):
        both = panel.add_window_yield(both, window, lo=FIRST_SEASON, hi=season)
    both = reliable_checkpoint(both)
    return both.where(F.col("campana") < season), both.where(F.col("campana") == season)


def two_stage_fold(harvest: DataFrame, season: int, trees: int = 500) -> tuple:
    """The two-stage model's scores for one season; the last training season weighs ten times as much as earlier ones."""
    train, test = two_stage_rows(harvest, season)
    spec = M.ModelSpec([("ordinal", c, {}) for c in ("id_estacion", "id_zona", "variedad", "modo", "color")],
                       ["superficie", "area_known", "altitud", *WINDOW_YIELDS], "forest", {"trees": trees}, weight="_weight")
    model = spec.fit(train.withColumn("_weight", F.when(F.col("campana") == season - 1, 1.0).otherwise(0.1)))
    sides = [V.forecast_metrics(model.transform(side), truth="truth").first() for side in (train, test)]
    return season, sides[0].n, sides[1].n, sides[0].rmse, sides[1].rmse, sides[1].mape


def two_stage_forecast_scores(spark: SparkSession, data_dir: str, trees: int = 500, folds=tuple(BACKTEST_FOLDS)) -> DataFrame:
    """Walk-forward scores of the two-stage model, season by season."""
    harvest = read_harvest(spark, data_dir)
    scores = run_concurrently([lambda k=k: two_stage_fold(harvest, k, trees) for k in folds])
    return spark.createDataFrame(scores, "season int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double, test_mape double")


def forecast_delivery(stored: DataFrame, delivery: DataFrame, season: int, trees: int) -> tuple[M.FittedModel, DataFrame, DataFrame]:
    """The model fitted on the ``stored`` seasons before ``season``, its training rows, and the forecast of each row delivered."""
    earlier = stored.where(F.col("campana") < season).withColumn("_row", F.lit(None).cast("long"))
    features = reliable_checkpoint(panel.add_harvest_features(reliable_checkpoint(impute.clean_panel(earlier.unionByName(delivery)))))
    train = features.where(F.col("campana").between(14, season - 1))
    model = M.final_forest(trees=trees).fit(train)
    return model, train, model.transform(features.where(F.col("campana") == season)).select("_row", *FORECAST_KEYS, "prediction")


def season_replay(spark: SparkSession, data_dir: str, trees: int = 200, seasons=(19, 20, 21, 22)) -> DataFrame:
    """Replay the seasons as they happened: receive the plots, forecast them, receive their harvest, score the forecast.

    The panel is stored by season, and each delivery replaces its own season alone. Every
    forecast reads what is stored by then. Forecasts and fitted models are kept as
    versions. The last season's harvest is still unknown, so it has no scores.
    """
    harvest = read_harvest(spark, data_dir)
    root = f"{dataset_root(spark, data_dir)}/replay"
    write_whole(harvest.where(F.col("campana") < min(seasons)), f"{root}/panel", "campana")

    def judge(season: int, stored: DataFrame, plots: DataFrame, harvested: DataFrame) -> tuple:
        model, train, found = forecast_delivery(stored, plots, season, trees)
        model.save(new_version(f"{root}/models/{season}"))
        forecast = write_version(found, f"{root}/forecasts/{season}")
        fitted = train.agg(F.count(F.lit(1)).alias("rows"), F.avg("produccion").alias("mean")).first()
        truth = F.coalesce("produccion", F.lit(panel.SENTINEL)) if season < 22 else F.lit(None).cast("double")
        judged = forecast.join(harvested.select("_row", truth.alias("truth")), "_row").withColumn("mean", F.lit(fitted.mean))
        score = V.forecast_metrics(judged, truth="truth").first()
        baseline = judged.agg(V.rmse("truth", "mean").alias("rmse")).first().rmse
        return season, fitted.rows, forecast.count(), score.rmse, score.mape, baseline

    # Each forecast reads the versions stored when its plots arrived, so forecasts can run while later seasons come in.
    deliveries = []
    for season in seasons:
        delivered = harvest.where(F.col("campana") == season)
        numbered = reliable_checkpoint(delivered.withColumn("_row", F.monotonically_increasing_id()))
        plots = numbered.withColumn("produccion", F.lit(None).cast("double"))
        replace_part(plots.drop("_row"), f"{root}/panel", "campana", season)
        stored = read_parts(spark, f"{root}/panel", "campana", HARVEST_COLUMNS)
        deliveries.append((season, stored, plots, numbered))
        replace_part(numbered.drop("_row"), f"{root}/panel", "campana", season)
    scores = run_concurrently([lambda d=d: judge(*d) for d in deliveries])
    return spark.createDataFrame(scores, "season int, train_rows bigint, forecast_rows bigint, forecast_rmse double, "
                                         "forecast_mape double, baseline_rmse double")


def replayed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel as the last replay left it."""
    return read_parts(spark, f"{dataset_root(spark, data_dir)}/replay/panel", "campana", HARVEST_COLUMNS)
