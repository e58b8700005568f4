"""Encoder jobs: fit on the labelled seasons of the cleaned panel, apply to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.operators import encoders as E
from vinecast.plans.panel import materialised_clean_panel
from vinecast.plans.storage import current
from vinecast.schema import HARVEST_COLUMNS


def fit_rows(df: DataFrame, lo: int = 14, hi: int = 21, target: str = "produccion") -> DataFrame:
    """Labelled fit rows: seasons ``lo``..``hi`` with a known target."""
    return df.where(F.col("campana").between(lo, hi) & F.col(target).isNotNull())


def _encode(spark: SparkSession, data_dir: str, fit_fn, **kw) -> DataFrame:
    clean = materialised_clean_panel(spark, data_dir)
    step = fit_fn(fit_rows(clean), **kw)
    out = step.transform(clean)
    extra = [c for c in out.columns if c not in clean.columns]
    return out.select(*HARVEST_COLUMNS, *extra)


def quantile_rank_encode(spark, data_dir, column: str = "id_zona"):
    return _encode(spark, data_dir, E.fit_quantile_rank, column=column)


def threshold_encode(spark, data_dir, column: str = "variedad", method: str = "mean"):
    return _encode(spark, data_dir, E.fit_threshold, column=column, method=method)


def target_encode(spark, data_dir, column: str = "id_zona"):
    return _encode(spark, data_dir, E.fit_target, column=column)


def ordered_target_encode(spark, data_dir, column: str = "id_finca"):
    return _encode(spark, data_dir, E.fit_ordered_target, column=column)


EARLIER_ROWS_COLUMNS = ["id_finca", "id_zona", "id_estacion", "variedad", "modo", "tipo", "color"]
#: The order in which training rows count as earlier.
EARLIER_ROWS_ORDER = ["campana", "id_finca", "variedad", "modo", "tipo", "color", "id_zona", "id_estacion", "altitud", "superficie", "produccion"]


def earlier_rows_encode(spark, data_dir, columns=tuple(EARLIER_ROWS_COLUMNS)):
    """Training rows coded by their category's earlier rows only, all other rows by all its training rows."""
    clean = materialised_clean_panel(spark, data_dir)
    fitted = F.col("campana").between(14, 21) & F.col("produccion").isNotNull()
    others = clean.where(~F.coalesce(fitted, F.lit(False)))
    for column in columns:
        others = E.fit_ordered_target(fit_rows(clean), column).transform(others)
    coded = E.encode_by_earlier_rows(fit_rows(clean), list(columns), EARLIER_ROWS_ORDER)
    return coded.unionByName(others).select(*HARVEST_COLUMNS, *[f"{c}_cb" for c in columns])


def base_n_encode(spark, data_dir, column: str = "variedad", base: int = 2):
    return _encode(spark, data_dir, E.fit_base_n, column=column, base=base)


def ordinal_encode(spark, data_dir, column: str = "variedad"):
    return _encode(spark, data_dir, E.fit_ordinal, column=column)


def one_hot_encode(spark, data_dir, column: str = "variedad"):
    return _encode(spark, data_dir, E.fit_one_hot, column=column)


def count_encode(spark, data_dir, column: str = "variedad", min_group_size: int = 20):
    return _encode(spark, data_dir, E.fit_count, column=column, min_group_size=min_group_size)


def target_quantile_encode(spark, data_dir, column: str = "variedad"):
    return _encode(spark, data_dir, E.fit_target_quantile, column=column)


def random_effect_encode(spark, data_dir, column: str = "id_zona"):
    return _encode(spark, data_dir, E.fit_random_effect, column=column)


def quantile_bins(spark, data_dir, column: str = "altitud", bins: int = 5):
    return _encode(spark, data_dir, E.fit_quantile_bins, column=column, bins=bins)


def power_transform(spark, data_dir, column: str = "superficie"):
    return _encode(spark, data_dir, E.fit_yeo_johnson, column=column)


def standard_scale(spark, data_dir, columns=("superficie", "altitud")):
    clean = materialised_clean_panel(spark, data_dir)
    fit = fit_rows(clean)
    out = clean
    for c in columns:
        out = E.fit_standard(fit, c).transform(out)
    return out.select(*HARVEST_COLUMNS, *[f"{c}_z" for c in columns])


MINMAX_COLUMNS = ["campana", "superficie", "prod_shift_max", "prod_shift_avg", "prod_est_mean_change"]


def minmax_scale(spark, data_dir, columns=tuple(MINMAX_COLUMNS)):
    """Min-max scaling fitted on the feature rows of seasons 14-21."""
    out = current(spark, data_dir, "harvest_features")
    for step in E.fit_minmaxes(out.where(F.col("campana").between(14, 21)), list(columns)):
        out = step.transform(out)
    return out.select(*HARVEST_COLUMNS, *[f"{c}_mm" for c in columns])


def _held_out(spark, data_dir, fit_fn, column: str, test_season: int) -> DataFrame:
    clean = materialised_clean_panel(spark, data_dir)
    step = fit_fn(clean.where(F.col("campana") != test_season), column=column)
    return step.transform(clean).select(*HARVEST_COLUMNS, step.output)


def above_mean_flag(spark, data_dir, column: str = "variedad", test_season: int = 21):
    """Strictly-above-mean flag fitted on every season but the test one."""
    return _held_out(spark, data_dir, E.fit_above_mean, column, test_season)


def quartile_class(spark, data_dir, column: str = "variedad", test_season: int = 21):
    """Quartile class of the category mean, fitted on every season but the test one."""
    return _held_out(spark, data_dir, E.fit_quartile_class, column, test_season)
