"""Principal components of array columns: fitted once, saved, and applied to any rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROJECTION = "component int, share double, loadings array<double>, means array<double>"


def fit_components(rows: DataFrame, column: str, keep: float | int) -> DataFrame:
    """The principal components of the standardised elements of an array column.

    Keeps ``keep`` components, or with a fraction the fewest that together hold more
    than that share of the variance. Elements that do not vary play no part. Returns
    a projection, one row per component from 1 on: its share of the variance, and
    what each element, less its mean, adds to the score. Of a component's loadings
    the largest in absolute value is positive. Rows with a null element are left out;
    without variance there are no components.

    The driver holds one number for each pair of elements, however many rows there are.
    """
    spark = rows.sparkSession
    sound = rows.where(F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull())).select(array_to_vector(column).alias("v"))
    if sound.isEmpty():
        return spark.createDataFrame([], PROJECTION)
    stats = sound.select(Summarizer.metrics("mean", "std", "count").summary(F.col("v")).alias("s")).first().s
    means, spread = stats["mean"].toArray(), stats["std"].toArray()
    varied = spread > 1e-9 * np.maximum(np.abs(means), 1e-300)
    if not varied.any():
        return spark.createDataFrame([], PROJECTION)
    spread = spread * np.sqrt((stats["count"] - 1) / stats["count"])
    scale = np.where(varied, 1 / np.where(varied, spread, 1), 0)
    values, axes = np.linalg.eigh(covariance(sound, means, scale, stats["count"]))
    values, axes = np.maximum(values[::-1], 0), axes[:, ::-1].T
    shares = values / values.sum()
    count = keep if isinstance(keep, int) else int((np.cumsum(shares) <= keep).sum()) + 1
    largest = np.take_along_axis(axes, np.argmax(np.abs(np.round(axes, 12)), axis=1)[:, None], axis=1)
    loadings = axes * np.sign(largest) * scale
    rows = [(i + 1, float(shares[i]), loadings[i].tolist(), means.tolist()) for i in range(min(count, len(shares)))]
    return spark.createDataFrame(rows, PROJECTION)


def covariance(vectors: DataFrame, means: np.ndarray, scale: np.ndarray, count: int) -> np.ndarray:
    """Sums of products of the standardised vectors, added up within each task before they meet."""
    def products(batches):
        total = np.zeros((len(means), len(means)))
        for batch in batches:
            x = (np.stack(batch["a"]) - means) * scale if len(batch) else np.zeros((0, len(means)))
            total += x.T @ x
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    parts = vectors.select(vector_to_array("v").alias("a")).mapInPandas(products, "row int, sums array<double>")
    sums = parts.select("row", F.posexplode("sums").alias("at", "x")).groupBy("row", "at").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros((len(means), len(means)))
    out[sums["row"], sums["at"]] = sums["x"]
    return (out + out.T) / 2 / count


def project(rows: DataFrame, column: str, projection: DataFrame, output: str = "scores") -> DataFrame:
    """``rows`` with their scores on all components, as an array; null where ``column`` is."""
    axes = projection.agg(F.array_sort(F.collect_list(F.struct("component", "loadings", "means"))).alias("_axes"))
    score = lambda axis: F.aggregate(
        F.zip_with(F.zip_with(column, axis["means"], lambda x, mean: x - mean), axis["loadings"], lambda x, load: x * load),
        F.lit(0.0), lambda total, x: total + x)
    scored = rows.crossJoin(F.broadcast(axes)).withColumn(output, F.when(F.col(column).isNotNull(), F.transform("_axes", score)))
    return scored.select(*[c for c in rows.columns if c != output], output)
