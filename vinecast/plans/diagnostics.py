"""Fold tables, prediction diagnostics, forecast comparison and back-filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.operators import validation as V
from vinecast.operators.encoders import fit_one_hot
from vinecast.operators.models import ModelSpec
from vinecast.operators import impute, panel
from vinecast.plans.encoding import fit_rows
from vinecast.plans.modeling import BACKTEST_FOLDS, group_mean_baseline, saved_model
from vinecast.plans.panel import cleaned_panel, materialised_clean_panel
from vinecast.plans.storage import current, enriched_rows
from vinecast.plans.weather import training_frame_of
from vinecast.schema import FORECAST_KEYS, HARVEST_COLUMNS, STORED_COLUMNS
from vinecast.session import dataset_root, reliable_checkpoint
from vinecast.sources import content_stamp, latest_version, read_harvest, read_parts, read_prior_forecast, replace_part, write_whole
from vinecast.sources.writers import sort_forecast


def _seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season of every modelling row; later steps neither add nor drop rows."""
    return training_frame_of(read_harvest(spark, data_dir).select("campana"))


def walk_forward_folds(spark: SparkSession, data_dir: str, lo: int = 19, hi: int = 21) -> DataFrame:
    """Per fold k: train on seasons < k, test on k."""
    return V.fold_table(_seasons(spark, data_dir), list(range(lo, hi + 1)),
                        lambda season, k: season < k, lambda season, k: season == k)


def leave_season_out_folds(spark: SparkSession, data_dir: str, seasons=tuple(BACKTEST_FOLDS)) -> DataFrame:
    """Per fold k: test on k, train on every other season (later ones included)."""
    return V.fold_table(_seasons(spark, data_dir), list(seasons),
                        lambda season, k: season != k, lambda season, k: season == k)


SHUFFLE_COLUMNS = ["campana", "id_finca", "variedad", "modo", "tipo", "color", "superficie", "produccion"]


def shuffled_folds(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Each row's fold from a seeded hash of its delivered values: order- and partition-free.

    Computed averages take no part; their last digits can differ from run to run.
    """
    frame = training_frame_of(current(spark, data_dir, "harvest_features"))
    fold = F.floor(V.hashed_unit(STORED_COLUMNS, seed) * folds).cast("int")
    return frame.withColumn("fold", fold).select(*SHUFFLE_COLUMNS, "fold")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.forecast_metrics(group_mean_baseline(spark, data_dir))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.residuals(group_mean_baseline(spark, data_dir))


def error_by_segment(spark: SparkSession, data_dir: str, group: str = "variedad") -> DataFrame:
    return V.error_by_segment(V.residuals(group_mean_baseline(spark, data_dir)), group)


COMPARE_KEYS = ["id_finca", "variedad", "modo", "tipo", "color"]


def compare_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New season-22 forecast against the earlier one, matched on the plot key."""
    from vinecast.plans.modeling import score_season
    new = score_season(spark, data_dir).groupBy(*COMPARE_KEYS).agg(F.sum("produccion").alias("new"))
    prior = read_prior_forecast(spark, data_dir).groupBy(*COMPARE_KEYS).agg(F.sum("produccion").alias("prior"))
    return prior.join(new, COMPARE_KEYS, "inner").select(
        *COMPARE_KEYS, "prior", "new", F.abs(F.col("new") - F.col("prior")).alias("abs_diff"))


def backfill_target(spark: SparkSession, data_dir: str, season: int = 22) -> DataFrame:
    """The cleaned panel with the season's missing harvest filled by the forecast.

    The panel is stored once for each state of the harvest table, by season. The
    season's stored feature rows, one for each cleaned row, take their own forecasts
    and replace that season alone; a rerun replaces it again.
    """
    root = f"{dataset_root(spark, data_dir)}/backfilled_panel/{content_stamp(spark, f'{data_dir}/harvest.parquet')}"
    if not latest_version(spark, root, "whole"):
        write_whole(cleaned_panel(spark, data_dir).select(*HARVEST_COLUMNS, F.lit(False).alias("predicted")), root, "campana")
    scored = saved_model(spark, data_dir).transform(enriched_rows(spark, data_dir).where(F.col("campana") == season))
    # Feature tables hold the sentinel where the cleaned panel has no value.
    known = scored.withColumns({c: F.nullif(F.col(c), F.lit(panel.SENTINEL)) for c in ("altitud", "superficie", "produccion")})
    filled = known.select(*HARVEST_COLUMNS[:-1], F.coalesce("produccion", "prediction").alias("produccion"),
                          (F.col("produccion").isNull() & F.col("prediction").isNotNull()).alias("predicted"))
    replace_part(filled, root, "campana", season)
    return read_parts(spark, root, "campana", [*HARVEST_COLUMNS, "predicted"])


def fill_by_model(spark: SparkSession, data_dir: str, trees: int = 50) -> DataFrame:
    """Predict unknown areas with a forest fitted on rows whose area is known."""
    raw = read_harvest(spark, data_dir)
    df = impute.parse_altitude(raw)
    known = F.col("superficie") > 0
    inputs = ["campana", "id_finca", "id_zona", "id_estacion", "altitud", "variedad", "modo", "tipo", "color",
              "produccion"]
    spec = ModelSpec([], inputs, "forest", {"trees": trees, "min_leaf": 1, "max_features": "onethird"},
                     label="superficie")
    model = spec.fit(df.where(known))
    scored = model.transform(df, output="_area")
    return scored.select(*[F.when(known, F.col("superficie")).otherwise(F.col("_area")).alias(c)
                           if c == "superficie" else c for c in HARVEST_COLUMNS],
                         F.coalesce(known, F.lit(False)).alias("superficie_real"))


def tree_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regression tree's harvest prediction as a feature column."""
    clean = materialised_clean_panel(spark, data_dir)
    spec = ModelSpec([("one_hot", c, {}) for c in ["variedad", "modo", "tipo", "color"]],
                     ["superficie", "altitud"], "tree", {"max_depth": 10})
    model = spec.fit(fit_rows(clean))
    return model.transform(clean, output="tree_pred").select(*HARVEST_COLUMNS, "tree_pred")


def pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance of the principal components of the standardised daily features."""
    from vinecast.operators.components import fit_components
    from vinecast.operators.weather import DAILY_FEATURES, daily_feature_array
    table = current(spark, data_dir, "daily_weather_features")
    found = fit_components(table.select(daily_feature_array(table).alias("features")), "features", len(DAILY_FEATURES))
    rows, run = [], 0.0
    for component, share in found.select("component", "share").orderBy("component").collect():
        run += share
        rows.append((component, share, run))
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, cumulative double")


ISOLATION_COLUMNS = ["superficie", "altitud", "prod_shift1", "prod_shift2", "prod_he_shift1"]


def isolation_flag(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """Outlier flag of the panel feature rows from isolation trees fitted on seasons 14-21."""
    return isolation_flag_scores(spark, data_dir, trees, seed).drop("iso_score")


def isolation_flag_scores(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """The isolation score behind each flag, next to the flag."""
    from vinecast.operators.isolation import fit_isolation_forest, isolation_scores
    feats = current(spark, data_dir, "harvest_features")
    forest = fit_isolation_forest(feats.where(F.col("campana").between(14, 21)), ISOLATION_COLUMNS,
                                  trees=trees, seed=seed)
    return isolation_scores(feats, forest)


# Season-window yield inputs of the two-stage model; prefixed so they never
# collide with the panel's own expanding-history columns.
WINDOW_YIELD_COLUMNS = [f"window_{c}" for c in (
    "prod_he_mean_year", "prod_he_std_year", "prod_he_var_mean_year", "prod_he_var_std_year",
    "prod_he_mean_hist", "prod_he_std_hist", "prod_he_var_mean_hist", "prod_he_var_std_hist")]


def two_stage_forecast(spark: SparkSession, data_dir: str, season: int = 22, cutoff: int = 20,
                       trees: int = 200) -> DataFrame:
    """Season forecast after predicting unknown areas with a model, adding
    previous-season and prior-seasons yield features, and fitting the final
    forest with old seasons down-weighted."""
    from vinecast.operators.models import final_forest
    from vinecast.session import reliable_checkpoint
    filled = fill_by_model(spark, data_dir).drop("superficie_real")
    filled = impute.zero_to_null(filled, ["altitud"])
    filled = reliable_checkpoint(impute.fill_group_mean(filled, ["altitud"], ["id_estacion"]))
    feats = panel.add_harvest_features(filled)
    rows = reliable_checkpoint(_attach_window_yield(feats, filled))
    spec = final_forest(trees=trees)
    spec.columns = list(WINDOW_YIELD_COLUMNS)
    spec.weight = "_weight"
    train = rows.where(F.col("campana").between(14, season - 1)).withColumn(
        "_weight", F.when(F.col("campana") < cutoff, 0.1).otherwise(1.0))
    model = spec.fit(train)
    scored = model.transform(rows.where(F.col("campana") == season))
    return sort_forecast(scored.select(*FORECAST_KEYS, F.col("prediction").alias("produccion")))


def _attach_window_yield(feats: DataFrame, filled: DataFrame) -> DataFrame:
    """Window-yield statistics joined on their group keys (one row per group)."""
    out = feats
    for window, suffix in (("previous", "year"), ("prior", "hist")):
        frame = (-1, -1) if window == "previous" else (None, -1)
        rows = panel.positive_yield(filled)
        for keys, prefix in ((["variedad", "modo", "id_zona"], "prod_he"), (["variedad", "modo"], "prod_he_var")):
            st = panel.season_window_stats(filled, rows, keys, frame)
            m, s = f"window_{prefix}_mean_{suffix}", f"window_{prefix}_std_{suffix}"
            ok = F.col("campana").between(18, 22) & (F.col("n") > 0)
            st = st.select(*keys, "campana", F.when(ok, F.col("mean")).alias(m),
                           F.when(ok, F.when(F.col("n") == 1, F.lit(-1.0)).otherwise(F.sqrt("var"))).alias(s))
            out = out.join(st, [*keys, "campana"], "left").select(*feats.columns, *[c for c in out.columns
                                                                                   if c not in feats.columns], m, s)
    return out


def local_outlier_flag(spark: SparkSession, data_dir: str, k: int = 20, threshold: float = 1.5) -> DataFrame:
    """Local-outlier flag of every panel feature row against its 20 nearest
    training rows (seasons 14-21) on standardised modelling columns: -1 when
    the local outlier factor exceeds ``threshold``, else 1."""
    from vinecast.operators.encoders import fit_standard
    from vinecast.operators.neighbours import local_outlier_factor
    from vinecast.plans.panel import harvest_features_frame
    from vinecast.session import reliable_checkpoint
    feats = harvest_features_frame(spark, data_dir).withColumn("_row_id", F.monotonically_increasing_id())
    feats = reliable_checkpoint(feats)
    fit = feats.where(F.col("campana").between(14, 21))
    scaled = feats
    for c in ISOLATION_COLUMNS:
        scaled = fit_standard(fit, c).transform(scaled)
    zcols = [f"{c}_z" for c in ISOLATION_COLUMNS]
    train = scaled.where(F.col("campana").between(14, 21))
    lof = local_outlier_factor(train, scaled, zcols, "_row_id", "_row_id", k=k)
    out = feats.join(lof, "_row_id", "left")
    return out.select(*[c for c in feats.columns if c != "_row_id"], "lof",
                      F.when(F.col("lof") > threshold, -1).otherwise(1).alias("lof_flag"))
