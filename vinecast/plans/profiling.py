"""Exploration and profiling jobs over the panel and weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinecast.operators import profile as PR
from vinecast.operators.quantiles import exact_quantiles
from vinecast.operators.validation import hashed_unit
from vinecast.operators.weather import DAILY_FEATURES, HOURLY_FEATURES
from vinecast.plans.panel import materialised_clean_panel, season_abs_change
from vinecast.schema import CATEGORICAL_COLUMNS, HARVEST_COLUMNS
from vinecast.sources import read_harvest, read_table


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_harvest(spark, data_dir)
    return h.groupBy("campana").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.coalesce(F.sum("produccion"), F.lit(0.0)) / 1e6).alias("total_produccion_millions"),
        F.avg("produccion").alias("mean_produccion"),
        F.avg(F.when(F.col("superficie") > 0, F.col("superficie"))).alias("mean_superficie"))


SEASONS = list(range(14, 23))


def entity_season_matrix(spark: SparkSession, data_dir: str, seasons=tuple(SEASONS)) -> DataFrame:
    """Farm-by-season harvest totals; non-positive or unknown totals are null."""
    h = read_harvest(spark, data_dir)
    per = h.groupBy("id_finca", "campana").agg(F.sum("produccion").alias("t"))
    per = per.withColumn("t", F.when(F.col("t") > 0, F.col("t")))
    return per.groupBy("id_finca").agg(
        *[F.max(F.when(F.col("campana") == s, F.col("t"))).alias(f"season_{s}") for s in seasons])


def entity_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_harvest(spark, data_dir)
    return h.groupBy("id_finca").agg(F.count(F.lit(1)).alias("rows"),
                                     F.stddev_samp("produccion").alias("produccion_std")) \
        .orderBy(F.col("produccion_std").desc_nulls_last(), "id_finca")


def top_changes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest absolute season-on-season harvest changes of a plot."""
    ch = season_abs_change(spark, data_dir).where(F.col("prod_abs_change").isNotNull())
    order = [F.col("prod_abs_change").desc(), "campana", "id_finca", "variedad", "modo", "prod_lag1"]
    top = ch.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "campana", "id_finca", "variedad",
                      "modo", "produccion", "prod_lag1", "prod_abs_change")


def top_categories(spark: SparkSession, data_dir: str, column: str = "variedad", k: int = 10) -> DataFrame:
    h = read_harvest(spark, data_dir)
    top = h.groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), column).limit(k)
    return h.join(F.broadcast(top.select(column)), column, "left_semi").select(*HARVEST_COLUMNS)


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_harvest(spark, data_dir).select("variedad", "color").distinct()


def tukey_filter(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Rows whose harvest lies within ``factor`` interquartile ranges of the quartiles."""
    h = read_harvest(spark, data_dir)
    q1, q3 = exact_quantiles(h, "produccion", [0.25, 0.75])
    if q1 is None:
        return h.where(F.lit(False)).select(*HARVEST_COLUMNS)
    iqr = q3 - q1
    return h.where(F.col("produccion").between(q1 - factor * iqr, q3 + factor * iqr)).select(*HARVEST_COLUMNS)


def random_split(spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    h = read_harvest(spark, data_dir)
    u = hashed_unit(HARVEST_COLUMNS, seed)
    return h.withColumn("split", F.when(u < share, "test").otherwise("train"))


HIERARCHY = [("id_finca", "id_zona"), ("id_zona", "id_estacion"), ("id_finca", "id_estacion")]


def dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_harvest(spark, data_dir)
    parts = []
    for parent, child in HIERARCHY:
        per = h.groupBy(parent).agg(F.count_distinct(child).alias("n_children"))
        dist = per.groupBy("n_children").agg(F.count(F.lit(1)).alias("parents"))
        parts.append(dist.select(F.lit(parent).alias("parent"), F.lit(child).alias("child"), "n_children",
                                 "parents"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("max_children", F.max("n_children").over(Window.partitionBy("parent", "child")))


def value_shares(spark: SparkSession, data_dir: str, column: str = "variedad") -> DataFrame:
    h = read_harvest(spark, data_dir).where(F.col(column).isNotNull())
    counts = h.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = h.agg(F.count(F.lit(1)).alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(column, "rows", (F.col("rows") * 100.0 / F.col("_t")).alias("pct"))


def new_entity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each season's rows whose farm-variety-mode-type key is new."""
    h = read_harvest(spark, data_dir)
    key = ["id_finca", "variedad", "modo", "tipo"]
    first = h.groupBy(*key).agg(F.min("campana").alias("_first"))
    j = h.join(first, key, "left")
    return j.groupBy("campana").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_if(F.col("campana") == F.col("_first")).alias("new_rows")) \
        .withColumn("new_pct", F.col("new_rows") * 100.0 / F.col("rows"))


def recoverable_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_harvest(spark, data_dir)
    per = h.groupBy("id_finca").agg(
        F.max(F.when((F.col("superficie") == 0) | F.col("superficie").isNull(), 1).otherwise(0)).alias("z"),
        F.max(F.when(F.col("superficie") > 0, 1).otherwise(0)).alias("p"))
    return per.agg(F.sum("z").cast("bigint").alias("farms_zero_area"),
                   F.sum(F.col("z") * F.col("p")).cast("bigint").alias("farms_recoverable")) \
        .select(F.coalesce("farms_zero_area", F.lit(0)).cast("bigint").alias("farms_zero_area"),
                F.coalesce("farms_recoverable", F.lit(0)).cast("bigint").alias("farms_recoverable"))


def _farm_presence(spark, data_dir, season):
    h = read_harvest(spark, data_dir)
    return h.groupBy("id_finca").agg(
        F.max(F.col("campana") == season).alias("in_forecast"),
        F.max(F.col("campana").between(14, season - 1)).alias("in_training"))


def unseen_entities(spark: SparkSession, data_dir: str, season: int = 22) -> DataFrame:
    p = _farm_presence(spark, data_dir, season)
    return p.where(F.col("in_forecast") & ~F.col("in_training")).select("id_finca")


def shared_entities(spark: SparkSession, data_dir: str, season: int = 22) -> DataFrame:
    p = _farm_presence(spark, data_dir, season)
    return p.where(F.col("in_forecast") & F.col("in_training")).select("id_finca")


def profile_table(spark: SparkSession, data_dir: str, table: str = "harvest") -> DataFrame:
    return PR.profile_table(read_table(spark, data_dir, table), table)


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.null_report(read_harvest(spark, data_dir))


DUPLICATE_CHECKS = [
    ("harvest", None), ("harvest", ["campana", "id_finca", "variedad", "modo"]),
    ("harvest", ["campana", "id_finca", "variedad", "modo", "tipo", "color"]),
    ("daily_weather", None), ("daily_weather", ["id_estacion", "date"]),
    ("hourly_weather", None), ("hourly_weather", ["id_estacion", "validTimeUtc"]),
    ("prior_forecast", None), ("prior_forecast", ["id_finca", "variedad", "modo", "tipo", "color"]),
]


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [PR.duplicate_counts(read_table(spark, data_dir, t), t, k) for t, k in DUPLICATE_CHECKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NUMERIC_HARVEST = [c for c in HARVEST_COLUMNS if c != "altitud"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.describe_numeric(read_harvest(spark, data_dir), NUMERIC_HARVEST)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_harvest(spark, data_dir)
    text = [f.name for f in h.schema.fields if f.dataType.typeName() == "string"]
    return PR.describe_categorical(h, text)


CORRELATION_COLUMNS = ["campana", "altitud", "variedad", "modo", "tipo", "color", "superficie", "produccion"]


def correlation_matrix(spark: SparkSession, data_dir: str, segment=None) -> DataFrame:
    clean = materialised_clean_panel(spark, data_dir)
    if segment is not None:
        clean = clean.where(segment)
    return PR.correlation_matrix(clean, CORRELATION_COLUMNS)


def modelling_numeric_columns(frame: DataFrame) -> dict:
    """Every numeric modelling column as an expression: scalar columns other than
    the target and the categoricals, then each weather array element under its
    manifest name."""
    cols = {c: F.col(c) for c in frame.columns
            if c not in CATEGORICAL_COLUMNS and c not in ("produccion", "daily_features", "hourly_features")}
    cols.update({n: F.col("daily_features")[i] for i, n in enumerate(DAILY_FEATURES)})
    cols.update({n: F.col("hourly_features")[i] for i, n in enumerate(HOURLY_FEATURES)})
    return cols


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    from vinecast.plans.storage import enriched_rows
    from vinecast.plans.weather import training_frame_of
    frame = training_frame_of(enriched_rows(spark, data_dir))
    return PR.target_correlation(frame, modelling_numeric_columns(frame))


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    from vinecast.plans.storage import enriched_rows
    from vinecast.plans.weather import training_frame_of
    frame = training_frame_of(enriched_rows(spark, data_dir))
    return PR.mutual_information(frame, modelling_numeric_columns(frame), CATEGORICAL_COLUMNS)


def histogram(spark: SparkSession, data_dir: str, bins: int = 10, log: bool = False) -> DataFrame:
    h = read_harvest(spark, data_dir)
    v = h.where(F.col("produccion") > 0).select(F.log("produccion").alias("v")) if log else \
        h.where(F.col("produccion").isNotNull()).select(F.col("produccion").alias("v"))
    return PR.histogram(v, "v", bins)


def box_summary(spark: SparkSession, data_dir: str, group: str = "variedad") -> DataFrame:
    return PR.box_summary(read_harvest(spark, data_dir), "produccion", group)


ASSOCIATION_COLUMNS = ["id_zona", "id_estacion", "variedad", "modo", "tipo", "color"]


def categorical_association(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.categorical_association(read_harvest(spark, data_dir), ASSOCIATION_COLUMNS)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.approx_profile(read_table(spark, data_dir, "hourly_weather"))
