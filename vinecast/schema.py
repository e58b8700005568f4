"""Column names and declared schemas of the harvest panel and weather tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 harvest panel columns, in file order (raw files are renamed by position).
HARVEST_COLUMNS = [
    "campana", "id_finca", "id_zona", "id_estacion", "altitud", "variedad",
    "modo", "tipo", "color", "superficie", "produccion",
]

HARVEST_SCHEMA = T.StructType([
    T.StructField("campana", T.IntegerType()),
    T.StructField("id_finca", T.LongType()),
    T.StructField("id_zona", T.LongType()),
    T.StructField("id_estacion", T.LongType()),
    T.StructField("altitud", T.StringType()),
    T.StructField("variedad", T.IntegerType()),
    T.StructField("modo", T.IntegerType()),
    T.StructField("tipo", T.IntegerType()),
    T.StructField("color", T.IntegerType()),
    T.StructField("superficie", T.DoubleType()),
    T.StructField("produccion", T.DoubleType()),
])

# A plot is the series key of the panel.
PLOT_KEYS = ["id_finca", "variedad", "modo"]
# Tie-break after the season when a plot has several rows in one season.
PLOT_ORDER = ["campana", "superficie", "produccion", "tipo", "color", "altitud"]

CATEGORICAL_COLUMNS = [
    "id_finca", "id_zona", "id_estacion", "variedad", "modo", "tipo", "color",
    "prod_shift1_gt_shift2",
]

# Columns that cleaning leaves as they were delivered.
STORED_COLUMNS = ["campana", "id_finca", "id_zona", "id_estacion", "variedad", "modo", "tipo", "color", "produccion"]

FORECAST_KEYS = ["id_finca", "variedad", "modo", "tipo", "color", "superficie"]
PREDICTION_ID_COLUMNS = ["campana", "id_finca", "variedad", "modo", "tipo", "color",
                         "superficie", "produccion"]

# Weather variables of the daily table, in the order the daily features use them.
DAILY_VARIABLES = [
    "Dewpoint", "Evapotranspiration", "FeelsLike", "GlobalHorizontalIrradiance",
    "Gust", "MSLP", "PrecipAmount", "RelativeHumidity", "SnowAmount",
    "Temperature", "UVIndex", "Visibility", "WindSpeed",
]
# Variables whose daily minimum is averaged.
DAILY_MIN_VARIABLES = [
    "Dewpoint", "FeelsLike", "Gust", "MSLP", "RelativeHumidity", "Temperature",
    "Visibility", "WindSpeed",
]
# The 36 daily columns averaged per month, in feature order.
DAILY_MEAN_SOURCES = (
    [f"{v}LocalDayAvg" for v in DAILY_VARIABLES]
    + [f"{v}LocalDayMax" for v in DAILY_VARIABLES]
    + [f"{v}LocalDayMin" for v in DAILY_MIN_VARIABLES]
    + ["TemperatureLocalAfternoonAvg", "TemperatureLocalOvernightAvg"]
)
# Hourly-rate columns summed (x 24) per month, and the monthly total's name.
DAILY_SUM_SOURCES = {
    "SumTotalPrecipAmountLocalDay": "PrecipAmountLocalDayAvg",
    "SumTotalSnowAmountLocalDay": "SnowAmountLocalDayAvg",
}
MONTHLY_MEASURES = [f"Mean{c}" for c in DAILY_MEAN_SOURCES] + list(DAILY_SUM_SOURCES)
# Measures whose missing monthly values mean "nothing fell" and become 0.
ZERO_FILLED_FAMILIES = ("Gust", "Snow", "Precip")

DAILY_WEATHER_SCHEMA = T.StructType(
    [T.StructField("date", T.IntegerType()), T.StructField("id_estacion", T.LongType())]
    + [T.StructField(f"{v}LocalDay{s}", T.DoubleType())
       for v in DAILY_VARIABLES for s in ("Avg", "Max", "Min")]
    + [T.StructField(c, T.DoubleType()) for c in (
        "TemperatureLocalAfternoonAvg", "TemperatureLocalOvernightAvg",
        "PrecipAmountLocalDaytimeAvg", "PrecipAmountLocalNighttimeAvg",
        "SnowAmountLocalDaytimeAvg", "SnowAmountLocalNighttimeAvg")]
)

HOURLY_WEATHER_SCHEMA = T.StructType([
    T.StructField("validTimeUtc", T.TimestampNTZType()),
    T.StructField("id_estacion", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("uvIndex", T.DoubleType()),
    T.StructField("relativeHumidity", T.DoubleType()),
    T.StructField("windSpeed", T.DoubleType()),
])

PRIOR_FORECAST_SCHEMA = T.StructType([
    T.StructField("id_finca", T.LongType()),
    T.StructField("variedad", T.IntegerType()),
    T.StructField("modo", T.IntegerType()),
    T.StructField("tipo", T.IntegerType()),
    T.StructField("color", T.IntegerType()),
    T.StructField("superficie", T.DoubleType()),
    T.StructField("produccion", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "harvest": HARVEST_SCHEMA,
    "daily_weather": DAILY_WEATHER_SCHEMA,
    "hourly_weather": HOURLY_WEATHER_SCHEMA,
    "prior_forecast": PRIOR_FORECAST_SCHEMA,
}

MONTHS = [1, 2, 3, 4, 5, 6]
