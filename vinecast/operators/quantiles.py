"""Exact quantiles of one column without holding the column in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer; for a whole large table that does not scale. Here each
needed order statistic is found in three distributed passes:

1. ``percentile_approx`` brackets the wanted rank between two values whose
   rank error is bounded by ``n / accuracy``;
2. one aggregate counts the rows below each bracket (and checks the bracket
   really contains the rank, widening it to the full range if not);
3. the rows inside the brackets are reduced to (value, count) pairs, so heavy
   ties cost one row, and a running count over those few pairs picks the value.

Quantiles are then linearly interpolated between order statistics, position
``p * (n - 1)`` from 0, as Spark's ``percentile`` and NumPy's default do.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 1_000_000) -> list:
    """Linearly interpolated quantiles of the non-null values of ``col``."""
    if not probs:
        return []
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    n = vals.count()
    if n == 0:
        return [None] * len(probs)
    ranks = sorted({r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    slack = 2.0 / accuracy
    lo_p = [max(0.0, r / max(n - 1, 1) - slack) for r in ranks]
    hi_p = [min(1.0, r / max(n - 1, 1) + slack) for r in ranks]
    stats = vals.agg(F.percentile_approx("x", lo_p + hi_p, accuracy).alias("q"),
                     F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo_v, hi_v = stats.q[: len(ranks)], stats.q[len(ranks):]
    counts = vals.agg(*[F.count_if(F.col("x") < a).alias(f"b{i}") for i, a in enumerate(lo_v)],
                      *[F.count_if(F.col("x") <= b).alias(f"e{i}") for i, b in enumerate(hi_v)]).first()
    bands = []
    for i, r in enumerate(ranks):
        a, b, below = lo_v[i], hi_v[i], counts[f"b{i}"]
        if not (below <= r < counts[f"e{i}"]):
            a, b, below = stats.lo, stats.hi, 0
        bands.append((r, a, b, below))
    spark = df.sparkSession
    band_df = spark.createDataFrame(bands, "r long, a double, b double, below long")
    inside = vals.join(F.broadcast(band_df), (F.col("x") >= F.col("a")) & (F.col("x") <= F.col("b")))
    counted = inside.groupBy("r", "below", "x").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("r").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted.withColumn("upto", F.col("below") + F.sum("c").over(w))
    picked = running.where(F.col("upto") > F.col("r")).groupBy("r").agg(F.min("x").alias("v"))
    at = {row.r: row.v for row in picked.collect()}
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        out.append(at[lo] + (pos - lo) * (at[hi] - at[lo]))
    return out


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                      accuracy: int = 1_000_000, out: str = "q") -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``, as an
    array column ``out`` in the order of ``probs``; one row per group with a value.

    Works like :func:`exact_quantiles`, per group and without any collect:
    approximate brackets per group, one pass counting rows below each bracket,
    one pass over the rows inside the brackets reduced to (value, count) pairs.
    A bracket that misses its rank (small groups) widens to the group's range.
    """
    m = len(probs)
    slack = 2.0 / accuracy
    lo_p = [max(0.0, p - slack) for p in probs]
    hi_p = [min(1.0, p + slack) for p in probs]
    v = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    per = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_min"), F.max("_x").alias("_max"),
        F.percentile_approx("_x", lo_p, accuracy).alias("_a"),
        F.percentile_approx("_x", hi_p, accuracy).alias("_b"))
    joined = v.join(per, keys) if keys else v.crossJoin(F.broadcast(per))
    counts = joined.groupBy(*keys).agg(
        F.array(*[F.count_if(F.col("_x") < F.col("_a")[i]) for i in range(m)]).alias("_below"),
        F.array(*[F.count_if(F.col("_x") <= F.col("_b")[i]) for i in range(m)]).alias("_upto"))
    br = per.join(counts, keys) if keys else per.crossJoin(counts)
    pos = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    ok = [(F.col("_below")[i] <= F.floor(pos[i])) & (F.ceil(pos[i]) < F.col("_upto")[i]) for i in range(m)]
    br = br.select(
        *keys, "_n",
        F.array(*[F.when(ok[i], F.col("_a")[i]).otherwise(F.col("_min")) for i in range(m)]).alias("_lo"),
        F.array(*[F.when(ok[i], F.col("_b")[i]).otherwise(F.col("_max")) for i in range(m)]).alias("_hi"),
        F.array(*[F.when(ok[i], F.col("_below")[i]).otherwise(F.lit(0)) for i in range(m)]).alias("_bel"))
    rows = v.join(br, keys) if keys else v.crossJoin(F.broadcast(br))
    member = F.filter(F.sequence(F.lit(0), F.lit(m - 1)),
                      lambda i: (F.col("_x") >= F.col("_lo")[i]) & (F.col("_x") <= F.col("_hi")[i]))
    band = rows.select(*keys, "_n", "_bel", "_x", F.explode(member).alias("_i"))
    cells = band.groupBy(*keys, "_i", "_x").agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"),
                                                F.first("_bel").alias("_bel"))
    w = Window.partitionBy(*keys, "_i").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p_of = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1)
    cells = cells.withColumns({"_upto": F.col("_bel")[F.col("_i")] + F.sum("_c").over(w),
                               "_pos": p_of * (F.col("_n") - 1)})
    picked = cells.groupBy(*keys, "_i").agg(
        F.min(F.when(F.col("_upto") > F.floor("_pos"), F.col("_x"))).alias("_vlo"),
        F.min(F.when(F.col("_upto") > F.ceil("_pos"), F.col("_x"))).alias("_vhi"),
        F.first("_pos").alias("_pos"))
    q = picked.withColumn("_q", F.col("_vlo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_vhi") - F.col("_vlo")))
    return q.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", "_q"))).alias("_s")) \
        .select(*keys, F.col("_s").getField("_q").alias(out))
