"""Folds, scores and diagnostics of predictions; all distributed aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Smallest positive double step at 1.0; guards percentage errors against a zero truth.
EPSILON = 2.220446049250313e-16


def rmse(truth: str = "produccion", pred: str = "prediction") -> Column:
    return F.sqrt(F.avg((F.col(truth) - F.col(pred)) ** 2))


def mape(truth: str = "produccion", pred: str = "prediction") -> Column:
    return F.avg(F.abs(F.col(truth) - F.col(pred)) / F.greatest(F.abs(F.col(truth)), F.lit(EPSILON)))


def forecast_metrics(preds: DataFrame, truth: str = "produccion", pred: str = "prediction",
                     area: str = "superficie") -> DataFrame:
    """n, RMSE, MAPE (a fraction) and RMSE after multiplying both sides by area."""
    rows = preds.where(F.col(truth).isNotNull() & F.col(pred).isNotNull())
    scaled_ok = F.col(area).isNotNull()
    sq_area = F.when(scaled_ok, ((F.col(truth) - F.col(pred)) * F.col(area)) ** 2)
    return rows.agg(F.count(F.lit(1)).alias("n"), rmse(truth, pred).alias("rmse"),
                    mape(truth, pred).alias("mape"), F.sqrt(F.avg(sq_area)).alias("area_rmse"))


def residuals(preds: DataFrame, truth: str = "produccion", pred: str = "prediction") -> DataFrame:
    """Signed and absolute error per row, worst first."""
    rows = preds.where(F.col(truth).isNotNull() & F.col(pred).isNotNull())
    out = rows.withColumns({"error": F.col(truth) - F.col(pred)}).withColumn("abs_error", F.abs("error"))
    return out.orderBy(F.col("abs_error").desc(), "campana", "id_finca", "variedad", "modo")


def error_by_segment(res: DataFrame, group: str = "variedad") -> DataFrame:
    return res.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("abs_error").alias("mean_abs_error"),
        F.max("abs_error").alias("max_abs_error"), F.stddev_samp("abs_error").alias("std_abs_error"))


def fold_table(frame: DataFrame, folds: list[int], train_pred, test_pred) -> DataFrame:
    """One row per (fold, role): row count and season range of each side.

    Each row is expanded once per fold it serves, so one pass computes all folds.
    """
    fold = F.explode(F.array(*[F.lit(k) for k in folds])).alias("fold")
    x = frame.select("campana", fold)
    role = F.when(test_pred(F.col("campana"), F.col("fold")), F.lit("test")) \
        .when(train_pred(F.col("campana"), F.col("fold")), F.lit("train"))
    x = x.withColumn("role", role)
    stats = x.where(F.col("role").isNotNull()).groupBy("fold", "role").agg(
        F.count(F.lit(1)).alias("rows"), F.min("campana").alias("min_campana"),
        F.max("campana").alias("max_campana"))
    spark = frame.sparkSession
    grid = spark.createDataFrame([(k, r) for k in folds for r in ("train", "test")], "fold int, role string")
    return grid.join(stats, ["fold", "role"], "left").select(
        F.col("fold").cast("int"), "role", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("min_campana").cast("int"), F.col("max_campana").cast("int"))


def hashed_unit(cols: list[str], seed: int) -> Column:
    """A value in [0, 1) that depends only on the row's values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 40)).cast("double")) / float(1 << 40)
