"""Missing-value handling: sentinels to null, group means, cascades.

Group means are computed with ``groupBy`` (partial aggregation on the map side,
so a hot group costs no more than a cold one) and joined back on the group key.
The per-group table has one row per group; Spark's adaptive execution
broadcasts it when its measured size is below the broadcast threshold and
otherwise uses a skew-aware sort-merge join. A window partitioned by a coarse
key (station, variety) would instead send a whole group to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinecast.functions.scalar import range_midpoint
from vinecast.session import reliable_checkpoint


def zero_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact 0 becomes null in ``cols``."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                           for c in cols})


def fill_constant(df: DataFrame, cols: list[str], value: float = 0) -> DataFrame:
    """Null becomes ``value`` in ``cols``."""
    return df.na.fill(value, subset=cols)


def group_means(df: DataFrame, cols: list[str], keys: list[str], prefix: str = "_mean_") -> DataFrame:
    """One row per group of ``keys``: the mean of each of ``cols`` (nulls skipped)."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(prefix + c) for c in cols])


def fill_group_mean(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Null in each of ``cols`` takes the mean of that column over rows sharing ``keys``.

    A group with no value leaves null. Rows with a null key keep their values.
    Every row counts in the mean, so repeated rows weigh twice.
    """
    prefix = "_mean_"
    means = group_means(df, cols, keys, prefix)
    joined = df.join(means, on=keys, how="left")
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(prefix + c)) for c in cols})
    return filled.select(*df.columns)


def fill_cascade(df: DataFrame, col: str, levels: list[list[str]]) -> DataFrame:
    """Fill nulls in ``col`` with group means, level after level.

    Each level averages the values present after the level before, so a value
    filled at one level counts in the means of the next (a repeated row counts
    each time). Rows sharing every level's key ("cells") always receive the same
    fill, so the cascade runs on a per-cell table of row count, known count and
    known sum: each level is one aggregate and join over cells, the cell table
    is checkpointed between levels so the plan stays linear, and the panel is
    joined to the final fill once. A row with a null key is not filled at the
    levels that use that key.
    """
    cell_keys = list(dict.fromkeys(k for level in levels for k in level))
    cells = df.groupBy(*cell_keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(col).alias("_known"),
        F.coalesce(F.sum(col), F.lit(0.0)).alias("_sum"))
    cells = cells.withColumn("_fill", F.lit(None).cast("double"))
    for keys in levels:
        unknown = F.col("_rows") - F.col("_known")
        has_fill = F.col("_fill").isNotNull()
        level = cells.groupBy(*keys).agg(F.try_divide(
            F.sum(F.col("_sum") + F.when(has_fill, unknown * F.col("_fill")).otherwise(0.0)),
            F.sum(F.col("_known") + F.when(has_fill, unknown).otherwise(0))).alias("_mean"))
        cells = cells.join(level, keys, "left").withColumn("_fill", F.coalesce("_fill", "_mean")).drop("_mean")
        cells = reliable_checkpoint(cells)
    fills = cells.select(*[F.col(k).alias(f"_cell_{k}") for k in cell_keys], "_fill")
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(fills[f"_cell_{k}"]) for k in cell_keys])
    out = df.join(fills, cond, "left")
    return out.withColumn(col, F.coalesce(F.col(col), F.col("_fill").cast(df.schema[col].dataType))) \
        .select(*df.columns)


def fill_global_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Null takes the column's overall mean (a one-row aggregate, broadcast)."""
    prefix = "_gmean_"
    means = df.agg(*[F.avg(c).alias(prefix + c) for c in cols])
    joined = df.crossJoin(F.broadcast(means))
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(prefix + c)) for c in cols}).select(*df.columns)


def fill_element_means(df: DataFrame, col: str, size: int, key: str, weight: str) -> DataFrame:
    """Nulls within an array column take that element's mean over rows sharing
    ``key``, then over all rows so filled, then 0. A null array counts as ``size``
    nulls. Each row weighs ``weight``.
    """
    def means(rows: DataFrame, *keys: str) -> DataFrame:
        cells = rows.select(*keys, weight, F.posexplode(col).alias("_at", "_x"))
        mean = F.try_divide(F.sum(F.col("_x") * F.col(weight)), F.sum(F.when(F.col("_x").isNotNull(), F.col(weight))))
        found = cells.groupBy(*keys, "_at").agg(mean.alias("_mean")).groupBy(*keys)
        return found.agg(F.array_sort(F.collect_list(F.struct("_at", "_mean"))).getField("_mean").alias("_means"))

    def filled(rows: DataFrame) -> DataFrame:
        known = F.coalesce("_means", nulls)
        return rows.withColumn(col, F.zip_with(col, known, lambda x, mean: F.coalesce(x, mean))).select(*df.columns)

    nulls = F.array_repeat(F.lit(None).cast("double"), size)
    whole = df.withColumn(col, F.coalesce(col, nulls))
    once = reliable_checkpoint(filled(whole.join(means(whole, key), key, "left")))
    twice = filled(once.crossJoin(F.broadcast(means(once))))
    return twice.withColumn(col, F.transform(col, lambda x: F.coalesce(x, F.lit(0.0))))


def fill_from_fit(df: DataFrame, col: str, keys: list[str], fit_condition) -> DataFrame:
    """Null ``col`` takes its group mean learnt only from rows meeting ``fit_condition``."""
    prefix = "_fit_"
    means = df.where(fit_condition).groupBy(*keys).agg(F.avg(col).alias(prefix + col))
    joined = df.join(means, on=keys, how="left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col(prefix + col))).select(*df.columns)


def parse_altitude(df: DataFrame, col: str = "altitud") -> DataFrame:
    """Altitude text to a number: the mean of a range's parts, null when malformed."""
    return df.withColumn(col, range_midpoint(col))


# Area is filled from the most specific group to the broadest: the plot, then
# zone, station and the variety-mode pair, and finally the variety alone.
AREA_FILL_LEVELS = [
    ["id_finca", "variedad", "modo"],
    ["id_zona", "variedad", "modo"],
    ["id_estacion", "variedad", "modo"],
    ["variedad", "modo"],
    ["variedad"],
]


def clean_panel(df: DataFrame, fill_altitude: bool = True, fill_area: bool = True) -> DataFrame:
    """Clean the raw harvest panel.

    Altitude text is parsed to a number, exact zeros in altitude and area mean
    "unknown" and become null, altitude is filled with its station mean and area
    through :data:`AREA_FILL_LEVELS`. Harvest is untouched; row count is kept.
    Extra columns pass through unchanged.
    """
    out = parse_altitude(df)
    out = zero_to_null(out, ["altitud", "superficie"])
    if fill_altitude:
        out = fill_group_mean(out, ["altitud"], ["id_estacion"])
    if fill_area:
        out = fill_cascade(out, "superficie", AREA_FILL_LEVELS)
    return out
