"""Panel jobs: cleaning and the 28 harvest features, with their partial views.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.operators import impute, panel
from vinecast.schema import HARVEST_COLUMNS
from vinecast.plans.storage import write_current
from vinecast.session import dataset_root, reliable_checkpoint
from vinecast.sources import read_harvest, write_version


def cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw panel, cleaned (altitude parsed, zero sentinels nulled, groups filled)."""
    return impute.clean_panel(read_harvest(spark, data_dir))


def materialised_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel checkpointed to the shared checkpoint folder.

    Feature plans read the cleaned panel from many branches; checkpointing once
    cuts the five-level fill lineage that every branch would otherwise repeat.
    """
    return reliable_checkpoint(cleaned_panel(spark, data_dir))


def labelled_panel(spark: SparkSession, data_dir: str, lo: int = 14, hi: int = 21) -> DataFrame:
    """The modelling rows with their panel columns alone, as the feature table holds them."""
    rows = cleaned_panel(spark, data_dir).select(*HARVEST_COLUMNS).na.fill(panel.SENTINEL)
    return rows.where(F.col("campana").between(lo, hi))


def clean_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned panel, written as a table under the dataset's output folder."""
    out = cleaned_panel(spark, data_dir).select(*HARVEST_COLUMNS)
    return write_version(out, f"{dataset_root(spark, data_dir)}/clean_harvest")


def harvest_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harvest feature table (39 columns) as a lazy plan over a checkpointed clean panel."""
    return panel.harvest_feature_table(read_harvest(spark, data_dir))


def harvest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 panel features of every cleaned row, written with their manifest."""
    return write_current(spark, data_dir, "harvest_features")


def _clean_with(spark: SparkSession, data_dir: str, fn, cols: list[str]) -> DataFrame:
    return fn(materialised_clean_panel(spark, data_dir)).select(*HARVEST_COLUMNS, *cols)


def farm_area_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_with(spark, data_dir, panel.add_farm_area_features, panel.FARM_AREA_FEATURES)


def harvest_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_with(spark, data_dir, panel.add_harvest_lags, panel.LAG_FEATURES)


def station_growth_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_with(spark, data_dir,
                       lambda df: panel.add_station_growth_share(panel.add_harvest_lags(df)),
                       ["prod_est_mean_change"])


def yield_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_with(spark, data_dir,
                       lambda df: panel.add_yield_history(panel.add_harvest_lags(df)),
                       panel.HISTORY_FEATURES)


def peer_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_with(spark, data_dir,
                       lambda df: panel.add_peer_yield(panel.add_harvest_lags(df)),
                       panel.PEER_FEATURES)


def aggregate_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_with(spark, data_dir, panel.add_aggregate_lags, panel.AGGREGATE_LAG_FEATURES)


def season_abs_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags one and two rows back within the plot, without sentinel, and |change|."""
    return _clean_with(spark, data_dir, panel.add_abs_change,
                       ["prod_lag1", "prod_lag2", "prod_abs_change"])


def yield_and_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_with(spark, data_dir, panel.add_yield_and_logs,
                       ["prod_he", "log_produccion", "log1p_produccion", "log_superficie"])


def lagged_group_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_with(spark, data_dir, panel.add_lagged_group_yield,
                       ["prod_he_var_modo_mean_shift_1", "prod_he_var_modo_std_shift_1"])


def previous_season_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_with(spark, data_dir, lambda df: panel.add_window_yield(df, "previous"),
                       ["prod_he_mean_year", "prod_he_std_year", "prod_he_var_mean_year",
                        "prod_he_var_std_year"])


def prior_seasons_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_with(spark, data_dir, lambda df: panel.add_window_yield(df, "prior"),
                       ["prod_he_mean_hist", "prod_he_std_hist", "prod_he_var_mean_hist",
                        "prod_he_var_std_hist"])


def _parsed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_harvest(spark, data_dir)
    return impute.zero_to_null(impute.parse_altitude(raw), ["altitud"])


def fill_group_then_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Altitude: station mean first, then the overall mean of the partly filled column."""
    df = impute.fill_group_mean(_parsed_panel(spark, data_dir), ["altitud"], ["id_estacion"])
    return impute.fill_global_mean(df, ["altitud"]).select(*HARVEST_COLUMNS)


def fill_from_training(spark: SparkSession, data_dir: str, test_season: int = 21) -> DataFrame:
    """Altitude: station means learnt without the test season, applied to all rows."""
    df = _parsed_panel(spark, data_dir)
    return impute.fill_from_fit(df, "altitud", ["id_estacion"], F.col("campana") != test_season) \
        .select(*HARVEST_COLUMNS)
