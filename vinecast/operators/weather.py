"""Weather roll-ups: daily readings to months, hourly readings to days and months,
and the month pivots that give one wide row per station and year.

Every roll-up is a single ``groupBy`` with conditional aggregates, so a table is
scanned once however many measures it yields. The reduced tables (station x
year x month) are small; windows over them (fills by station, month lags) are
partitioned by station and hold at most one row per year and month.
Pivots list their months explicitly, so output schemas never depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinecast.functions.scalar import array_mean, array_std, array_sum, parse_compact_date, row_mean, row_sum
from vinecast.schema import (
    DAILY_MEAN_SOURCES, DAILY_SUM_SOURCES, MONTHLY_MEASURES, MONTHS, ZERO_FILLED_FAMILIES,
)

HOURLY_FAMILIES_TEMP = ["temp_avg_daytime", "temp_max_daytime", "temp_avg_nighttime", "temp_min_nighttime"]
HOURLY_FAMILIES_LIGHT = ["MeanLightHours"]
HOURLY_FEATURES = [f"{fam}_month_{m}" for fam in HOURLY_FAMILIES_TEMP + HOURLY_FAMILIES_LIGHT for m in MONTHS]
DAILY_TOTAL_FEATURES = ["MeanPrecip", "TotalPrecip", "StdlPrecip", "MeanSnow", "TotalSnow"]
DAILY_FEATURES = [f"{m}Month{k}" for m in MONTHLY_MEASURES for k in MONTHS] + DAILY_TOTAL_FEATURES


def with_calendar(daily: DataFrame) -> DataFrame:
    """Parse the ``yyyyMMdd`` day and add calendar year and month."""
    day = parse_compact_date("date")
    return daily.withColumns({"year": F.year(day), "month": F.month(day)})


def monthly_rollup(daily: DataFrame, months: list[int] | None = None) -> DataFrame:
    """Per (station, year, month): the mean of each of the 36 daily measures and
    the monthly totals of rain and snow (24 x the day's hourly rate, 0 when none)."""
    d = with_calendar(daily)
    if months is not None:
        d = d.where(F.col("month").isin(months))
    aggs = [F.avg(c).alias(f"Mean{c}") for c in DAILY_MEAN_SOURCES]
    aggs += [F.coalesce(F.sum(F.col(src) * 24), F.lit(0.0)).alias(name)
             for name, src in DAILY_SUM_SOURCES.items()]
    return d.groupBy("id_estacion", "year", "month").agg(*aggs)


def pivot_months(df: DataFrame, keys: list[str], measures: list[str], name_fmt: str,
                 months: list[int] = MONTHS, period: str = "month") -> DataFrame:
    """Long to wide: one column per (measure, month), ordered by measure then month.

    ``df`` has one row per (keys, month); a missing month gives null.
    """
    aggs = [F.max(F.when(F.col(period) == k, F.col(m))).alias(name_fmt.format(m=m, k=k))
            for m in measures for k in months]
    return df.groupBy(*keys).agg(*aggs)


def fill_by_partition_mean(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Null takes the column's mean over rows sharing ``keys`` (a small reduced table)."""
    w = Window.partitionBy(*keys)
    return df.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(w)) for c in cols})


def daily_weather_long(daily: DataFrame) -> DataFrame:
    """January-June monthly weather, filled, one row per (year, station, month 1-6).

    Every station-year present gets all six months. Rain, snow and gust gaps in
    a month with readings become 0; any other gap, and every measure of a month
    without readings, takes the measure's mean for the same station and calendar
    month over the station's years.
    """
    monthly = monthly_rollup(daily, MONTHS)
    zero = [m for m in MONTHLY_MEASURES if any(f in m for f in ZERO_FILLED_FAMILIES)]
    months = daily.sparkSession.createDataFrame([(m,) for m in MONTHS], "month int")
    grid = monthly.select("year", "id_estacion").distinct().crossJoin(F.broadcast(months))
    full = grid.join(monthly.withColumn("_present", F.lit(True)), ["year", "id_estacion", "month"], "left")
    full = full.withColumns({m: F.when(F.col("_present"), F.coalesce(F.col(m), F.lit(0.0))) for m in zero})
    w = Window.partitionBy("id_estacion", "month")
    return full.select("year", "id_estacion", "month",
                       *[F.coalesce(F.col(m), F.avg(m).over(w)).alias(m) for m in MONTHLY_MEASURES])


def daily_weather_table(daily: DataFrame) -> DataFrame:
    """One row per (year, station); each measure is an array of its six months.

    The six monthly rows of a station-year are gathered with one bounded
    ``collect_list`` (at most six structs per group) and sorted by month.
    """
    long = daily_weather_long(daily)
    packed = long.groupBy("year", "id_estacion").agg(
        F.array_sort(F.collect_list(F.struct("month", *MONTHLY_MEASURES))).alias("_months"))
    return packed.select(F.col("year").cast("int"), F.col("id_estacion"),
                         *[F.col("_months").getField(m).alias(m) for m in MONTHLY_MEASURES])


def daily_weather_wide(daily: DataFrame) -> DataFrame:
    """The station-year table with each month as its own ``<measure>Month<m>`` column."""
    table = daily_weather_table(daily)
    return table.select("year", "id_estacion",
                        *[F.col(m)[k - 1].alias(f"{m}Month{k}") for m in MONTHLY_MEASURES for k in MONTHS])


def add_daily_totals(table: DataFrame) -> DataFrame:
    """Rain and snow totals, means and spread across the six monthly totals."""
    rain, snow = F.col("SumTotalPrecipAmountLocalDay"), F.col("SumTotalSnowAmountLocalDay")
    return table.withColumns({
        "MeanPrecip": array_mean(rain), "TotalPrecip": array_sum(rain), "StdlPrecip": array_std(rain),
        "MeanSnow": array_mean(snow), "TotalSnow": array_sum(snow),
    })


def gust_peak(table: DataFrame) -> DataFrame:
    """The largest of each row's 18 monthly gust means: average, highest and lowest of the day.

    The column's name says sum, as users of the table know it, but it holds the maximum.
    """
    gusts = F.concat(*[F.col(f"MeanGustLocalDay{s}") for s in ("Avg", "Max", "Min")])
    return table.select("year", "id_estacion", F.array_max(gusts).alias("GustDaySumMonth"))


def daily_feature_array(table: DataFrame) -> Column:
    """The 233 daily features of a row as one array, in manifest order."""
    return F.concat(*[F.col(m) for m in MONTHLY_MEASURES],
                    F.array(*[F.col(c).cast("double") for c in DAILY_TOTAL_FEATURES]))


def hourly_daily_summary(hourly: DataFrame, months: list[int] | None = None) -> DataFrame:
    """One row per (station, UTC date) with any reading: the counts and band means
    every hourly feature is built from. Times are never shifted to local time."""
    ts = F.col("validTimeUtc")
    h = hourly.withColumns({"date": F.to_date(ts), "_hour": F.hour(ts)})
    if months is not None:
        h = h.where(F.month(ts).isin(months))
    day_band = F.col("_hour").between(12, 16)
    night_band = F.col("_hour").between(1, 5)
    return h.groupBy("id_estacion", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.count_if(day_band) > 0).alias("has_12_16"),
        (F.count_if(night_band) > 0).alias("has_1_5"),
        F.avg(F.when(day_band, F.col("temperature"))).alias("temperature_avg_from_12_to_16"),
        F.avg(F.when(night_band, F.col("temperature"))).alias("temperature_avg_from_1_to_5"),
        F.count_if(F.col("uvIndex") > 0).alias("light_readings"),
    )


def daily_band_mean(hourly: DataFrame, a: int = 12, b: int = 16, col: str = "temperature") -> DataFrame:
    """Mean of ``col`` per station and UTC day over readings with hour in [a, b]."""
    ts = F.col("validTimeUtc")
    return (hourly.where(F.hour(ts).between(a, b))
            .groupBy("id_estacion", F.to_date(ts).alias("date"))
            .agg(F.avg(col).alias(f"{col}_avg_from_{a}_to_{b}")))


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


def hourly_weather_features(hourly: DataFrame, night_band: str = "afternoon") -> DataFrame:
    """Monthly afternoon-temperature and light-hour features, January to June.

    A day counts for temperature only if it has readings in both the 1-5 h and
    the 12-16 h bands. By default both night-time families are taken from the
    afternoon band, the behaviour the staged features were built with; pass
    ``night_band="night"`` to use the 1-5 h means instead.
    """
    days = _with_year_month(hourly_daily_summary(hourly, MONTHS))
    night_col = "temperature_avg_from_12_to_16" if night_band == "afternoon" else "temperature_avg_from_1_to_5"
    day_val = F.col("temperature_avg_from_12_to_16")
    temp = days.where(F.col("has_12_16") & F.col("has_1_5")).groupBy("id_estacion", "year", "month").agg(
        F.avg(day_val).alias("temp_avg_daytime"),
        F.max(day_val).alias("temp_max_daytime"),
        F.avg(night_col).alias("temp_avg_nighttime"),
        F.min(night_col).alias("temp_min_nighttime"),
    )
    light = days.groupBy("id_estacion", "year", "month").agg(
        F.avg("light_readings").alias("MeanLightHours"))
    temp_cols = [f"{f}_month_{m}" for f in HOURLY_FAMILIES_TEMP for m in MONTHS]
    light_cols = [f"{f}_month_{m}" for f in HOURLY_FAMILIES_LIGHT for m in MONTHS]
    temp_w = fill_by_partition_mean(
        pivot_months(temp, ["id_estacion", "year"], HOURLY_FAMILIES_TEMP, "{m}_month_{k}"),
        temp_cols, ["id_estacion"])
    light_w = fill_by_partition_mean(
        pivot_months(light, ["id_estacion", "year"], HOURLY_FAMILIES_LIGHT, "{m}_month_{k}"),
        light_cols, ["id_estacion"])
    out = temp_w.join(light_w, ["id_estacion", "year"], "inner")
    return out.select("id_estacion", F.col("year").cast("int"), *HOURLY_FEATURES)


def temperature_extremes(hourly: DataFrame) -> DataFrame:
    """Monthly hottest afternoon (12-16 h) and coldest night (1-5 h) per station,
    January to June, over days with readings in both bands."""
    days = _with_year_month(hourly_daily_summary(hourly, MONTHS))
    monthly = days.where(F.col("has_12_16") & F.col("has_1_5")).groupBy("id_estacion", "year", "month").agg(
        F.max("temperature_avg_from_12_to_16").alias("max_12_to_16_temp"),
        F.min("temperature_avg_from_1_to_5").alias("min_1_to_5_temp"),
    )
    fams = ["max_12_to_16_temp", "min_1_to_5_temp"]
    cols = [f"{f}_month_{m}" for f in fams for m in MONTHS]
    wide = fill_by_partition_mean(pivot_months(monthly, ["id_estacion", "year"], fams, "{m}_month_{k}"),
                                  cols, ["id_estacion"])
    return wide.select("id_estacion", F.col("year").cast("int"), *cols)


def hour_month_matrix(hourly: DataFrame, col: str = "uvIndex") -> DataFrame:
    """Sum of ``col`` by calendar month (rows) and UTC hour (columns)."""
    ts = F.col("validTimeUtc")
    h = hourly.withColumns({"month": F.month(ts), "_hour": F.hour(ts)})
    return h.groupBy("month").agg(
        *[F.sum(F.when(F.col("_hour") == k, F.col(col))).alias(f"hour_{k}") for k in range(24)])


def diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Mean temperature by month and UTC hour, min-max scaled within each month."""
    ts = F.col("validTimeUtc")
    means = (hourly.where(F.col("temperature").isNotNull())
             .groupBy(F.month(ts).alias("month"), F.hour(ts).alias("hour"))
             .agg(F.avg("temperature").alias("mean_temperature")))
    w = Window.partitionBy("month")
    lo, hi = F.min("mean_temperature").over(w), F.max("mean_temperature").over(w)
    return means.withColumn("scaled", F.when(hi > lo, (F.col("mean_temperature") - lo) / (hi - lo)))


def monthly_lag(monthly: DataFrame, measures: list[str] = MONTHLY_MEASURES) -> DataFrame:
    """Previous month present of every measure within (station, year)."""
    w = Window.partitionBy("id_estacion", "year").orderBy("month")
    return monthly.select("id_estacion", "year", "month",
                          *[F.lag(m, 1).over(w).alias(f"{m}_lag1") for m in measures])


def day_night_totals(daily: DataFrame) -> DataFrame:
    """Monthly rain and snow from daytime plus night-time rates (12 h each), Jan-Jun."""
    d = with_calendar(daily).where(F.col("month").isin(MONTHS))
    rain = (F.coalesce(F.col("PrecipAmountLocalDaytimeAvg"), F.lit(0.0))
            + F.coalesce(F.col("PrecipAmountLocalNighttimeAvg"), F.lit(0.0))) * 12
    snow = (F.coalesce(F.col("SnowAmountLocalDaytimeAvg"), F.lit(0.0))
            + F.coalesce(F.col("SnowAmountLocalNighttimeAvg"), F.lit(0.0))) * 12
    monthly = d.groupBy("id_estacion", "year", "month").agg(
        F.sum(rain).alias("TotalPrecip"), F.sum(snow).alias("TotalSnow"))
    wide = pivot_months(monthly, ["id_estacion", "year"], ["TotalPrecip", "TotalSnow"], "{m}Month{k}")
    return wide.select("id_estacion", F.col("year").cast("int"),
                       *[f"{m}Month{k}" for m in ("TotalPrecip", "TotalSnow") for k in MONTHS])


def _elements(table_col: str, months: list[int]) -> list[Column]:
    return [F.col(table_col)[k - 1] for k in months]


def seasonal_blocks(table: DataFrame) -> DataFrame:
    """Sum and mean of the UV-index monthly features over months 1-3 and 4-6.

    The blocks keep the names they carry in the staged features: months 1-3 are
    "Summer" and 4-6 "Winter".
    """
    uv = [c for c in MONTHLY_MEASURES if "UVIndexLocal" in c]
    first = [e for c in uv for e in _elements(c, [1, 2, 3])]
    second = [e for c in uv for e in _elements(c, [4, 5, 6])]
    return table.select(
        "year", "id_estacion",
        row_sum(first).alias("UVIndexSummerSum"), row_sum(second).alias("UVIndexWinterSum"),
        row_mean(first).alias("UVIndexSummerAvg"), row_mean(second).alias("UVIndexWinterAvg"))


# Annual collapse of the station-year table: output name -> (monthly measure, how).
ANNUAL_WEATHER = {
    "Gust": ("MeanGustLocalDayAvg", "sum"),
    "lluvia": ("SumTotalPrecipAmountLocalDay", "sum"),
    "nieve": ("SumTotalSnowAmountLocalDay", "sum"),
    "MSLP": ("MeanMSLPLocalDayAvg", "mean"),
    "Humidity": ("MeanRelativeHumidityLocalDayAvg", "mean"),
    "UVIndex": ("MeanUVIndexLocalDayAvg", "mean"),
    "Visibility": ("MeanVisibilityLocalDayAvg", "mean"),
    "WindSpeed": ("MeanWindSpeedLocalDayAvg", "mean"),
    "TemperatureLocalAfternoon": ("MeanTemperatureLocalAfternoonAvg", "mean"),
    "TemperatureLocalOvernight": ("MeanTemperatureLocalOvernightAvg", "mean"),
}


def annual_weather(table: DataFrame) -> DataFrame:
    """One value per measure and station-season: sums for gust, rain and snow,
    means for the rest."""
    cols = [(array_sum(F.col(src)) if how == "sum" else array_mean(F.col(src))).alias(name)
            for name, (src, how) in ANNUAL_WEATHER.items()]
    return table.select("id_estacion", F.pmod(F.col("year"), F.lit(2000)).cast("int").alias("campana"), *cols)


def enrich_with_weather(features: DataFrame, daily_features: DataFrame,
                        hourly_features: DataFrame) -> DataFrame:
    """Left-join each panel row to its station-year daily and hourly features.

    The season matches ``year mod 2000``. Weather arrives as two arrays in
    manifest order; a row whose station-season has no weather gets null there.
    The weather tables hold one row per station and year, so adaptive execution
    broadcasts them when small and sort-merges otherwise.
    """
    daily = daily_features.select(
        F.col("id_estacion").alias("_d_station"),
        F.pmod(F.col("year"), F.lit(2000)).cast("int").alias("_d_season"),
        daily_feature_array(daily_features).alias("daily_features"))
    hourly = hourly_features.select(
        F.col("id_estacion").alias("_h_station"),
        F.pmod(F.col("year"), F.lit(2000)).cast("int").alias("_h_season"),
        F.array(*[F.col(c).cast("double") for c in HOURLY_FEATURES]).alias("hourly_features"))
    out = features.join(daily, (features["id_estacion"] == daily["_d_station"])
                        & (features["campana"] == daily["_d_season"]), "left")
    out = out.join(hourly, (out["id_estacion"] == hourly["_h_station"])
                   & (out["campana"] == hourly["_h_season"]), "left")
    return out.select(*features.columns, "daily_features", "hourly_features")
