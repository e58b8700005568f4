"""Panel features over the (plot, season) harvest series.

Two kinds of keys are used, and treated differently:

* Fine keys - the plot ``(id_finca, variedad, modo)`` and the farm - hold a
  handful of rows per season. Lags over them are windows partitioned by the key.
* Coarse keys - season, station, variety, zone - can hold a large share of the
  panel (one variety is about a third of all rows). Statistics over them are
  ``groupBy`` aggregates, partially aggregated before the shuffle, and joined
  back on the key; a window would put the whole group in one task.

History over seasons is reduced to count, mean and centred sum of squares per
(key, season) and then accumulated over the small per-season table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinecast.schema import HARVEST_COLUMNS, PLOT_KEYS, PLOT_ORDER

SENTINEL = -1.0

FARM_AREA_FEATURES = ["sup_tot_camp_finca", "superficie_total", "n_var_camp_finca"]
LAG_FEATURES = [
    "prod_shift1", "prod_shift2", "sup_shift1", "sup_shift2", "prod_shift1_gt_shift2",
    "prod_shift_max", "prod_shift_change", "prod_shift_avg",
    "prod_he_shift1", "prod_he_shift2", "prod_he_shift_change", "prod_he_shift_avg",
]
HISTORY_FEATURES = [
    "prod_he_var_zone_mean_hist", "prod_he_var_zone_std_hist",
    "prod_he_var_mean_hist", "prod_he_var_std_hist",
]
PEER_FEATURES = ["prod_he_zone_mean", "prod_he_zone_std", "prod_he_var_mean", "prod_he_var_std"]
AGGREGATE_LAG_FEATURES = ["prod_var_shift_1", "prod_var_shift_2", "prod_finca_shift_1",
                          "prod_finca_shift_2"]

# The 28 panel features, in table order.
HARVEST_FEATURES = [
    "sup_tot_camp_finca", "superficie_total", "n_var_camp_finca",
    "prod_shift1", "prod_shift2", "sup_shift1", "sup_shift2", "prod_shift1_gt_shift2",
    "prod_shift_max", "prod_shift_change", "prod_shift_avg", "prod_est_mean_change",
    "prod_he_shift1", "prod_he_shift2", "prod_he_shift_change", "prod_he_shift_avg",
    "prod_he_var_zone_mean_hist", "prod_he_var_zone_std_hist",
    "prod_he_var_mean_hist", "prod_he_var_std_hist",
    "prod_var_shift_1", "prod_var_shift_2",
    "prod_he_zone_mean", "prod_he_zone_std", "prod_he_var_mean", "prod_he_var_std",
    "prod_finca_shift_1", "prod_finca_shift_2",
]
HARVEST_FEATURE_TABLE = HARVEST_COLUMNS + HARVEST_FEATURES


def plot_window(keys: list[str] = PLOT_KEYS, order: list[str] = PLOT_ORDER) -> Window:
    """Rows of one plot in season order, ties broken by the listed columns, nulls first."""
    return Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def yield_per_hectare(prod: str = "produccion", area: str = "superficie") -> Column:
    """Harvest per hectare; null when either side is null or the area is 0."""
    return F.try_divide(F.col(prod), F.col(area))


def _join_back(df: DataFrame, stats: DataFrame, keys: list[str], new_cols: list[str]) -> DataFrame:
    return df.join(stats, on=keys, how="left").select(*df.columns, *new_cols)


def _trend(a: Column, b: Column, sentinel: float) -> tuple[Column, Column]:
    """Change and average of two lags; the average is the first lag alone when
    the second is the sentinel."""
    return a - b, F.when(b == F.lit(sentinel), a).otherwise((a + b) / 2)


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], prefix: str = "_k_") -> Column:
    """Join condition: every key equal, a null equal to a null."""
    return _all([left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def add_harvest_lags(df: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """Lags one and two rows back within the plot, with trend columns.

    A missing or null lag is ``sentinel``; the sentinel then enters the trend
    columns as a number.

    Rows that tie on the plot and every ordering column (repeated rows above
    all) are collapsed to one row with a count before the plot window, so a
    huge group of copies never sits in one window partition. Within a group the
    first copy looks back to the previous distinct rows, the second copy to the
    first and the previous distinct row, and every later copy to copies of
    itself; copies are told apart by their smallest row ids, found with two
    aggregates.
    """
    from vinecast.session import reliable_checkpoint
    keys = PLOT_KEYS + [c for c in PLOT_ORDER]
    ided = reliable_checkpoint(df.withColumn("_lid", F.monotonically_increasing_id()))
    groups = ided.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_lid").alias("_id0"))
    g0 = groups.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_id0")
    rest = ided.join(g0, _null_safe(ided, g0, keys)).where(F.col("_lid") != F.col("_id0"))
    second = rest.groupBy(*keys).agg(F.min("_lid").alias("_id1"))
    w = plot_window()
    he = yield_per_hectare()
    d = groups.withColumn("_he", he)
    d = d.select(*keys, "_c", "_id0",
                 *[F.lag(x, k).over(w).alias(f"_{n}{k}") for n, x in (("p", "produccion"), ("s", "superficie"),
                                                                      ("h", "_he")) for k in (1, 2)],
                 F.lag("_c", 1).over(w).alias("_c1"))
    s2 = second.select(*[F.col(k).alias(f"_k2_{k}") for k in keys], "_id1")
    d = d.join(s2, _null_safe(d, s2, keys, "_k2_"), "left").drop(*[f"_k2_{k}" for k in keys])
    dk = d.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in d.columns if c not in keys])
    j = ided.join(dk, _null_safe(ided, dk, keys)).drop(*[f"_k_{k}" for k in keys])
    first = F.col("_lid") == F.col("_id0")
    second_copy = F.col("_lid") == F.col("_id1")
    own = {"p": F.col("produccion"), "s": F.col("superficie"), "h": he}

    def lag1(n: str) -> Column:
        return F.when(first, F.col(f"_{n}1")).otherwise(own[n])

    def lag2(n: str) -> Column:
        back = F.when(F.col("_c1") >= 2, F.col(f"_{n}1")).otherwise(F.col(f"_{n}2"))
        return F.when(first, back).when(second_copy, F.col(f"_{n}1")).otherwise(own[n])

    def filled(c: Column) -> Column:
        return F.coalesce(c, F.lit(sentinel))

    out = j.withColumns({
        "prod_shift1": filled(lag1("p")), "prod_shift2": filled(lag2("p")),
        "sup_shift1": filled(lag1("s")), "sup_shift2": filled(lag2("s")),
        "prod_he_shift1": filled(lag1("h")), "prod_he_shift2": filled(lag2("h")),
    }).select(*df.columns, "prod_shift1", "prod_shift2", "sup_shift1", "sup_shift2",
              "prod_he_shift1", "prod_he_shift2")
    a, b = F.col("prod_shift1"), F.col("prod_shift2")
    ha, hb = F.col("prod_he_shift1"), F.col("prod_he_shift2")
    change, avg = _trend(a, b, sentinel)
    he_change, he_avg = _trend(ha, hb, sentinel)
    return out.withColumns({
        "prod_shift1_gt_shift2": F.when(a > b, 1).otherwise(0).cast("int"),
        "prod_shift_max": F.greatest(a, b),
        "prod_shift_change": change,
        "prod_shift_avg": avg,
        "prod_he_shift_change": he_change,
        "prod_he_shift_avg": he_avg,
    })


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def add_farm_area_features(df: DataFrame) -> DataFrame:
    """Farm area per season, the farm's mean seasonal area, and varieties per season.

    The mean counts each season once: it is taken over the per-season table,
    not over rows.
    """
    per_season = df.groupBy("id_finca", "campana").agg(
        F.coalesce(F.sum("superficie"), F.lit(0.0)).alias("sup_tot_camp_finca"),
        F.count_distinct("variedad").alias("n_var_camp_finca"),
    )
    per_farm = per_season.groupBy("id_finca").agg(F.avg("sup_tot_camp_finca").alias("superficie_total"))
    out = _join_back(df, per_season, ["id_finca", "campana"], ["sup_tot_camp_finca", "n_var_camp_finca"])
    out = _join_back(out, per_farm, ["id_finca"], ["superficie_total"])
    return out.select(*df.columns, *FARM_AREA_FEATURES)


def _station_growth_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("campana", "id_estacion").agg(
        F.avg("prod_shift1_gt_shift2").alias("prod_est_mean_change"))


def add_station_growth_share(df: DataFrame) -> DataFrame:
    """Share of rows per (season, station) whose last harvest beat the one before."""
    return _join_back(df, _station_growth_stats(df), ["campana", "id_estacion"], ["prod_est_mean_change"])


def season_moments(df: DataFrame, value: str, keys: list[str], season: str = "campana") -> DataFrame:
    """Per (keys, season): count, mean and centred sum of squares of ``value``."""
    return df.groupBy(*keys, season).agg(
        F.count(value).alias("_n"),
        F.avg(value).alias("_mean"),
        (F.var_pop(value) * F.count(value)).alias("_m2"),
    )


def accumulate_moments(moments: DataFrame, keys: list[str], frame_end: int = 0,
                       season: str = "campana", frame_start=None) -> DataFrame:
    """Combine per-season moments over a range of seasons relative to the row's
    (``frame_start`` .. ``frame_end``; by default every season up to the current
    one, ``frame_end=-1`` for strictly earlier ones, ``(-1, -1)`` for exactly the
    previous season) into count, mean and sample variance.

    Means are re-centred on the key's first seasonal mean before squaring, so
    large values do not cancel; the variance is clamped at 0.
    """
    order = Window.partitionBy(*keys).orderBy(season)
    start = Window.unboundedPreceding if frame_start is None else frame_start
    frame = order.rangeBetween(start, frame_end)
    ref = F.first("_mean", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    with_ref = moments.withColumn("_ref", ref)
    n = F.sum("_n").over(frame)
    s = F.sum(F.col("_n") * (F.col("_mean") - F.col("_ref"))).over(frame)
    q = F.sum(F.col("_m2") + F.col("_n") * (F.col("_mean") - F.col("_ref")) ** 2).over(frame)
    acc = with_ref.select(*keys, season, n.alias("_cn"), s.alias("_cs"), q.alias("_cq"), "_ref")
    mean = F.try_divide(F.col("_cs"), F.col("_cn")) + F.col("_ref")
    m2 = F.greatest(F.col("_cq") - F.try_divide(F.col("_cs") * F.col("_cs"), F.col("_cn")), F.lit(0.0))
    var = F.when(F.col("_cn") >= 2, m2 / (F.col("_cn") - 1))
    return acc.select(*keys, season, F.col("_cn").alias("n"), mean.alias("mean"), var.alias("var"))


def _yield_history_stats(df: DataFrame, value: str = "prod_he_shift1", sentinel: float = SENTINEL):
    first_season = df.agg(F.min("campana").alias("_first_season"))
    first = F.col("campana") == F.col("_first_season")
    out = []
    for keys, prefix in ((["variedad", "modo", "id_zona"], "prod_he_var_zone"),
                         (["variedad", "modo"], "prod_he_var")):
        acc = accumulate_moments(season_moments(df, value, keys), keys)
        mean_c, std_c = f"{prefix}_mean_hist", f"{prefix}_std_hist"
        stats = acc.crossJoin(F.broadcast(first_season)).select(
            *keys, "campana",
            F.when(first, F.lit(sentinel)).otherwise(F.col("mean")).alias(mean_c),
            F.when(first | (F.col("n") == 1), F.lit(sentinel)).otherwise(F.sqrt("var")).alias(std_c),
        )
        out.append((stats, keys + ["campana"], [mean_c, std_c]))
    return out


def add_yield_history(df: DataFrame, value: str = "prod_he_shift1", sentinel: float = SENTINEL) -> DataFrame:
    """Expanding mean and sample deviation of ``value`` per (variety, mode[, zone])
    over all seasons up to and including the row's season.

    Rows of the panel's first season get the sentinel in all four columns; a
    deviation over one value is the sentinel too.
    """
    out = df
    for stats, keys, cols in _yield_history_stats(df, value, sentinel):
        out = _join_back(out, stats, keys, cols)
    return out


def _peer_stats(df: DataFrame, value: str = "prod_he_shift1", sentinel: float = SENTINEL):
    out = []
    for keys, prefix in ((["campana", "variedad", "modo", "id_zona"], "prod_he_zone"),
                         (["campana", "variedad", "modo"], "prod_he_var")):
        stats = df.groupBy(*keys).agg(
            F.avg(value).alias(f"{prefix}_mean"),
            F.when(F.count(value) == 1, F.lit(sentinel)).otherwise(F.stddev_samp(value)).alias(f"{prefix}_std"),
        )
        out.append((stats, keys, [f"{prefix}_mean", f"{prefix}_std"]))
    return out


def add_peer_yield(df: DataFrame, value: str = "prod_he_shift1", sentinel: float = SENTINEL) -> DataFrame:
    """Mean and sample deviation of ``value`` among rows of the same season,
    variety and mode, with and without zone. A one-row group has deviation -1."""
    out = df
    for stats, keys, cols in _peer_stats(df, value, sentinel):
        out = _join_back(out, stats, keys, cols)
    return out


def _aggregate_lag_stats(df: DataFrame, sentinel: float = SENTINEL):
    out = []
    for keys, (n1, n2) in ((["id_finca", "variedad"], ("prod_var_shift_1", "prod_var_shift_2")),
                           (["id_finca"], ("prod_finca_shift_1", "prod_finca_shift_2"))):
        totals = df.groupBy(*keys, "campana").agg(
            F.coalesce(F.sum("produccion"), F.lit(0.0)).alias("_total"))
        w = Window.partitionBy(*keys).orderBy("campana")
        lags = totals.select(
            *keys, "campana",
            F.coalesce(F.lag("_total", 1).over(w), F.lit(sentinel)).alias(n1),
            F.coalesce(F.lag("_total", 2).over(w), F.lit(sentinel)).alias(n2),
        )
        out.append((lags, keys + ["campana"], [n1, n2]))
    return out


def add_aggregate_lags(df: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """Farm-variety and farm harvest totals of the one and two previous seasons present."""
    out = df
    for stats, keys, cols in _aggregate_lag_stats(df, sentinel):
        out = _join_back(out, stats, keys, cols)
    return out


def add_harvest_features(clean: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """All 28 panel features of every cleaned row, over all seasons together.

    Lags are added first (a window over the plot) and that frame is
    checkpointed; every group statistic is then an aggregate of the same
    checkpointed frame, joined back once, so the plan grows linearly with the
    number of statistics. Features are computed from the cleaned values;
    afterwards every remaining null in any numeric column (the forecast
    season's harvest, an area or altitude no group could fill) becomes the
    sentinel. Extra input columns pass through ahead of the features.
    """
    from vinecast.session import reliable_checkpoint
    base = clean.columns
    lagged = reliable_checkpoint(add_harvest_lags(clean, sentinel))
    out = add_farm_area_features(lagged)
    out = _join_back(out, _station_growth_stats(lagged), ["campana", "id_estacion"], ["prod_est_mean_change"])
    for stats, keys, cols in _yield_history_stats(lagged, sentinel=sentinel):
        out = _join_back(out, stats, keys, cols)
    for stats, keys, cols in _aggregate_lag_stats(lagged, sentinel):
        out = _join_back(out, stats, keys, cols)
    for stats, keys, cols in _peer_stats(lagged, sentinel=sentinel):
        out = _join_back(out, stats, keys, cols)
    out = out.select(*base, *HARVEST_FEATURES)
    numeric = [f.name for f in out.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float")]
    return out.na.fill(sentinel, subset=numeric).withColumns(
        {c: F.col(c).cast(out.schema[c].dataType) for c in numeric})


def add_abs_change(df: DataFrame) -> DataFrame:
    """Harvest one and two rows back in the plot (null when none) and the absolute
    change from the previous one."""
    w = plot_window()
    out = df.withColumns({"prod_lag1": F.lag("produccion", 1).over(w),
                          "prod_lag2": F.lag("produccion", 2).over(w)})
    return out.withColumn("prod_abs_change", F.abs(F.col("prod_lag1") - F.col("produccion")))


def add_yield_and_logs(df: DataFrame) -> DataFrame:
    """Yield per hectare and logs of harvest and area; never infinite or NaN."""
    from vinecast.functions.scalar import safe_log, safe_log1p
    return df.withColumns({
        "prod_he": yield_per_hectare(),
        "log_produccion": safe_log("produccion"),
        "log1p_produccion": safe_log1p("produccion"),
        "log_superficie": safe_log("superficie"),
    })


def positive_yield(df: DataFrame, out: str = "_y") -> DataFrame:
    """Rows whose yield per hectare is defined and above 0, with that yield."""
    return df.withColumn(out, yield_per_hectare()).where(F.col(out) > 0)


def add_lagged_group_yield(df: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """Previous observed season's mean and deviation of positive yield per
    (variety, mode), inner-joined back: rows whose group had no positive yield
    that season are dropped."""
    keys = ["variedad", "modo"]
    groups = positive_yield(df).groupBy("campana", *keys).agg(
        F.avg("_y").alias("_m"), F.coalesce(F.stddev_samp("_y"), F.lit(0.0)).alias("_s"))
    w = Window.partitionBy(*keys).orderBy("campana")
    lagged = groups.select(
        "campana", *keys,
        F.coalesce(F.lag("_m", 1).over(w), F.lit(sentinel)).alias("prod_he_var_modo_mean_shift_1"),
        F.coalesce(F.lag("_s", 1).over(w), F.lit(sentinel)).alias("prod_he_var_modo_std_shift_1"))
    return df.join(lagged, ["campana", *keys], "inner").select(
        *df.columns, "prod_he_var_modo_mean_shift_1", "prod_he_var_modo_std_shift_1")


def season_window_stats(df: DataFrame, value_rows: DataFrame, keys: list[str], frame: tuple,
                        value: str = "_y") -> DataFrame:
    """Count, mean and variance of ``value`` over a season range relative to each
    (keys, season) present in ``df``, computed from per-season moments."""
    moments = season_moments(value_rows, value, keys)
    grid = df.select(*keys, "campana").distinct()
    full = grid.join(moments, [*keys, "campana"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    return accumulate_moments(full, keys, frame_start=frame[0], frame_end=frame[1])


def add_window_yield(df: DataFrame, window: str = "previous", lo: int = 18, hi: int = 22,
                     sentinel: float = SENTINEL) -> DataFrame:
    """Mean and deviation of positive yield per (variety, mode[, zone]) over exactly
    the previous season (``window="previous"``, ``*_year`` columns) or over all
    strictly earlier seasons (``"prior"``, ``*_hist`` columns), for seasons
    ``lo`` to ``hi``. A deviation over one value is the sentinel; no rows gives null.
    """
    frame = (-1, -1) if window == "previous" else (None, -1)
    suffix = "year" if window == "previous" else "hist"
    rows = positive_yield(df)
    out = df
    new_cols = []
    for keys, prefix in ((["variedad", "modo", "id_zona"], "prod_he"), (["variedad", "modo"], "prod_he_var")):
        stats = season_window_stats(df, rows, keys, frame)
        mean_c, std_c = f"{prefix}_mean_{suffix}", f"{prefix}_std_{suffix}"
        in_range = F.col("campana").between(lo, hi) & (F.col("n") > 0)
        stats = stats.select(
            *keys, "campana",
            F.when(in_range, F.col("mean")).alias(mean_c),
            F.when(in_range, F.when(F.col("n") == 1, F.lit(sentinel)).otherwise(F.sqrt("var"))).alias(std_c))
        out = _join_back(out, stats, [*keys, "campana"], [mean_c, std_c])
        new_cols += [mean_c, std_c]
    return out


def harvest_feature_table(raw: DataFrame) -> DataFrame:
    """The raw panel's rows, cleaned, with all panel features."""
    from vinecast.operators.impute import clean_panel
    from vinecast.session import reliable_checkpoint
    return add_harvest_features(reliable_checkpoint(clean_panel(raw))).select(*HARVEST_FEATURE_TABLE)
