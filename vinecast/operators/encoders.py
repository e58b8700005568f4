"""Fitted encoders and scalers.

Fitting is a distributed aggregate over the fit rows; applying is a left join
against a per-category lookup table (categories are few compared with rows, so
adaptive execution broadcasts the lookup when it is small) or a projection
with a handful of fitted numbers. Only bounded results reach the driver:
cut points, priors and counts of categories.

Every fitted step is a :class:`FittedStep` with ``transform(df)`` and
``save(path)`` / ``FittedStep.load(spark, path)``; lookups are stored as
Parquet beside a one-line JSON description.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinecast.session import reliable_checkpoint

_KEY = "_enc_key"


@dataclass
class FittedStep:
    kind: str
    column: str
    output: str
    params: dict = field(default_factory=dict)
    table: DataFrame | None = None

    # -- applying ---------------------------------------------------------
    def transform(self, df: DataFrame) -> DataFrame:
        if self.table is not None:
            return self._lookup(df)
        return df.withColumn(self.output, self._expression(F.col(self.column)))

    def _lookup(self, df: DataFrame) -> DataFrame:
        value_cols = [c for c in self.table.columns if c != _KEY]
        t = self.table.withColumnsRenamed({c: f"_enc_{c}" for c in value_cols})
        joined = df.join(t, df[self.column] == t[_KEY], "left")
        outs = self._lookup_outputs(value_cols)
        return joined.withColumns(outs).select(*df.columns, *outs.keys())

    def _lookup_outputs(self, value_cols: list[str]) -> dict[str, Column]:
        p, k = self.params, self.kind
        v = F.col(f"_enc_{value_cols[0]}") if value_cols else None
        if k == "one_hot":
            size = p["size"]
            pos = F.col("_enc_ordinal")
            return {self.output: F.transform(F.sequence(F.lit(1), F.lit(size)),
                                             lambda i: F.when(i == pos, 1).otherwise(0)) if size > 0
                    else F.array().cast("array<int>")}
        if k == "base_n":
            width, base = p["width"], p["base"]
            ordinal = F.coalesce(F.col("_enc_ordinal"), F.lit(0))
            digits = F.array(*[(F.floor(ordinal / F.lit(base ** (width - 1 - i))) % base).cast("int")
                               for i in range(width)]) if width > 0 else F.array().cast("array<int>")
            return {f"{self.column}_ordinal": ordinal.cast("int"), self.output: digits}
        default = p.get("default")
        out = F.coalesce(v, F.lit(default)) if default is not None else v
        return {self.output: out.cast(p.get("type", "double"))}

    def _expression(self, x: Column) -> Column:
        p, k = self.params, self.kind
        if k == "bins":
            inner = p["edges"][1:-1]
            return F.when(x.isNotNull(), sum((F.when(x >= F.lit(e), 1).otherwise(0) for e in inner),
                                             F.lit(0))).cast("int")
        if k == "minmax":
            lo, hi = p["lo"], p["hi"]
            if lo is None:
                return F.lit(None).cast("double")
            return (x - F.lit(lo)) / F.lit(hi - lo) if hi != lo else x - F.lit(lo)
        if k == "standard":
            mean, sd = p["mean"], p["sd"]
            if mean is None:
                return F.lit(None).cast("double")
            return (x - F.lit(mean)) / F.lit(sd) if sd else x - F.lit(mean)
        if k == "yeo_johnson":
            t = yeo_johnson(x, p["lambda"])
            return (t - F.lit(p["mean"])) / F.lit(p["sd"]) if p["sd"] else t - F.lit(p["mean"])
        raise ValueError(f"unknown step kind {k}")

    # -- persistence ------------------------------------------------------
    def save(self, path: str) -> None:
        meta = {"kind": self.kind, "column": self.column, "output": self.output, "params": self.params,
                "has_table": self.table is not None}
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/meta")
        if self.table is not None:
            self.table.write.parquet(f"{path}/table")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedStep":
        meta = json.loads(spark.read.text(f"{path}/meta").first().value)
        table = spark.read.parquet(f"{path}/table") if meta["has_table"] else None
        return FittedStep(meta["kind"], meta["column"], meta["output"], meta["params"], table)


# ---------------------------------------------------------------------------
# helpers


def _scalar(df: DataFrame, expr: Column):
    return df.agg(expr.alias("v")).first().v


def _seen(fit: DataFrame, column: str) -> DataFrame:
    return fit.where(F.col(column).isNotNull())


def _table(df: DataFrame, column: str, **values: Column) -> DataFrame:
    return df.select(F.col(column).alias(_KEY), *[v.alias(k) for k, v in values.items()])


def dense_ordinals(values: DataFrame, columns: list[str], start: int = 0) -> dict[str, DataFrame]:
    """For each column, its distinct non-null values numbered in ascending order: (column, ``ordinal``).

    All columns of one kind are numbered in one go. The distinct values are
    range-partitioned by a sort; each partition numbers its rows locally and adds
    the count of all earlier partitions, so no single task sees all categories.
    The sorted values are checkpointed, so a recomputation cannot move partition
    boundaries.
    """
    kinds: dict[T.DataType, list[str]] = {}
    for c in columns:
        t = values.schema[c].dataType
        kinds.setdefault(T.LongType() if isinstance(t, T.IntegralType) else t, []).append(c)
    out = {}
    for kind, same in kinds.items():
        cells = F.explode(F.array(*[F.struct(F.lit(i).alias("_at"), F.col(c).cast(kind).alias("_value")) for i, c in enumerate(same)]))
        distinct = values.select(cells.alias("c")).select("c.*").where("_value IS NOT NULL").distinct()
        ordered = reliable_checkpoint(distinct.orderBy("_at", "_value").select(
            "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
        parts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first"))
        before = F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        placed = ordered.join(F.broadcast(parts.select("_pid", (before - F.col("_first")).alias("_shift"))), "_pid").select(
            "_at", "_value", (F.col("_mid") + F.col("_shift")).alias("_place"))
        placed = reliable_checkpoint(placed)
        first = dict(placed.groupBy("_at").agg(F.min("_place")).collect())
        for i, c in enumerate(same):
            out[c] = placed.where(F.col("_at") == i).select(
                F.col("_value").cast(values.schema[c].dataType).alias(c),
                (F.col("_place") - first.get(i, 0) + start).cast("int").alias("ordinal"))
    return out


def dense_ordinal(values: DataFrame, column: str, start: int = 0) -> DataFrame:
    """Number the distinct non-null values of ``column`` in ascending order."""
    return dense_ordinals(values, [column], start)[column]


# ---------------------------------------------------------------------------
# category encoders: fit(fit_rows, column, target) -> FittedStep


def fit_ordinals(fit: DataFrame, columns: list[str], unseen: int = -1) -> list[FittedStep]:
    """Sorted distinct values -> 0..K-1 (numbers sort as numbers); unseen -> ``unseen``."""
    return [FittedStep("lookup", c, f"{c}_ord", {"default": unseen, "type": "int"},
                       t.select(F.col(c).alias(_KEY), F.col("ordinal").alias("code")))
            for c, t in dense_ordinals(fit, columns).items()]


def fit_ordinal(fit: DataFrame, column: str, unseen: int = -1, output: str | None = None) -> FittedStep:
    step = fit_ordinals(fit, [column], unseen)[0]
    step.output = output or step.output
    return step


def fit_one_hot(fit: DataFrame, column: str) -> FittedStep:
    """One indicator per fitted category, in sorted order; unseen -> all zeros."""
    t = dense_ordinal(fit, column, start=1).select(F.col(column).alias(_KEY), "ordinal")
    size = t.count()
    return FittedStep("one_hot", column, f"{column}_onehot", {"size": size}, t)


def fit_base_n(fit: DataFrame, column: str, base: int = 2) -> FittedStep:
    """Ordinal 1..K in sorted order written as base-``base`` digits; unseen -> 0."""
    t = dense_ordinal(fit, column, start=1).select(F.col(column).alias(_KEY), "ordinal")
    k = t.count()
    width = 0
    while base ** width <= k:
        width += 1
    return FittedStep("base_n", column, f"{column}_digits", {"base": base, "width": width, "size": k}, t)


def fit_quantile_rank(fit: DataFrame, column: str, target: str = "produccion",
                      probs=(0.25, 0.5, 0.75)) -> FittedStep:
    """Code = number of cut points <= the category's mean target, cuts being
    interpolated quantiles of the category means. Unseen categories get the mean
    of the category means (in target units)."""
    from vinecast.operators.quantiles import exact_quantiles
    # Stored before the cuts are found: a mean summed again in another order could fall on a cut's other side.
    means = reliable_checkpoint(_seen(fit, column).where(F.col(target).isNotNull()).groupBy(column)
                                .agg(F.avg(target).alias("m")))
    cuts = [c for c in exact_quantiles(means, "m", list(probs)) if c is not None]
    unseen = _scalar(means, F.avg("m"))
    code = sum((F.when(F.col("m") >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    t = means.select(F.col(column).alias(_KEY), code.cast("double").alias("code"))
    return FittedStep("lookup", column, f"{column}_code", {"default": unseen, "type": "double"}, t)


def fit_threshold(fit: DataFrame, column: str, target: str = "produccion", method: str = "mean") -> FittedStep:
    """1 if the category's mean (or median) target is >= the overall one, else 0."""
    from vinecast.operators.quantiles import exact_quantiles, grouped_quantiles
    if method not in ("mean", "median"):
        raise ValueError(f"method must be 'mean' or 'median', not {method!r}")
    rows = fit.where(F.col(target).isNotNull())
    if method == "mean":
        overall = _scalar(rows, F.avg(target))
        stats = _seen(rows, column).groupBy(column).agg(F.avg(target).alias("s"))
    else:
        overall = exact_quantiles(rows, target, [0.5])[0]
        stats = grouped_quantiles(_seen(rows, column), [column], target, [0.5]).select(
            column, F.col("q")[0].alias("s"))
    t = _table(stats, column, code=F.when(F.col("s") >= F.lit(overall), 1).otherwise(0))
    return FittedStep("lookup", column, f"{column}_code", {"default": 0, "type": "int"}, t)


def fit_above_mean(fit: DataFrame, column: str, target: str = "produccion") -> FittedStep:
    """1 if the category's mean target is strictly above the overall mean, else 0."""
    overall = _scalar(fit, F.avg(target))
    stats = _seen(fit, column).groupBy(column).agg(F.avg(target).alias("m"))
    t = _table(stats, column, code=F.when(F.col("m") > F.lit(overall), 1).otherwise(0))
    return FittedStep("lookup", column, f"{column}_above_mean", {"default": 0, "type": "int"}, t)


def fit_quartile_class(fit: DataFrame, column: str, target: str = "produccion") -> FittedStep:
    """0-3 by the quartiles of the category means; a category with no target gets 3,
    an unseen one null."""
    from vinecast.operators.quantiles import exact_quantiles
    stats = reliable_checkpoint(_seen(fit, column).groupBy(column).agg(F.avg(target).alias("m")))
    q1, q2, q3 = exact_quantiles(stats, "m", [0.25, 0.5, 0.75])
    m = F.col("m")
    code = (F.when(m.isNull(), 3).when(m < F.lit(q1), 0).when(m < F.lit(q2), 1).when(m < F.lit(q3), 2)
            .otherwise(3)) if q1 is not None else F.lit(3)
    t = stats.select(F.col(column).alias(_KEY), code.alias("code"))
    return FittedStep("lookup", column, f"{column}_percentiles", {"default": None, "type": "int"}, t)


def fit_target(fit: DataFrame, column: str, target: str = "produccion",
               min_samples_leaf: int = 20, smoothing: float = 10.0) -> FittedStep:
    """Category mean shrunk toward the prior with weight 1/(1+exp(-(n-leaf)/smoothing))."""
    rows = fit.where(F.col(target).isNotNull())
    prior = _scalar(rows, F.avg(target))
    stats = _seen(rows, column).groupBy(column).agg(F.count(target).alias("n"), F.avg(target).alias("m"))
    w = 1 / (1 + F.exp(-(F.col("n") - min_samples_leaf) / F.lit(smoothing)))
    value = F.when(F.col("n") == 1, F.lit(prior)).otherwise(w * F.col("m") + (1 - w) * F.lit(prior))
    t = _table(stats, column, value=value)
    return FittedStep("lookup", column, f"{column}_te", {"default": prior, "type": "double"}, t)


def fit_ordered_target(fit: DataFrame, column: str, target: str = "produccion") -> FittedStep:
    """(category target sum + prior) / (category count + 1); unseen -> prior."""
    rows = fit.where(F.col(target).isNotNull())
    prior = _scalar(rows, F.avg(target))
    stats = _seen(rows, column).groupBy(column).agg(F.count(target).alias("n"), F.sum(target).alias("s"))
    t = _table(stats, column, value=(F.col("s") + F.lit(prior)) / (F.col("n") + 1))
    return FittedStep("lookup", column, f"{column}_cb", {"default": prior, "type": "double"}, t)


def encode_by_earlier_rows(fit: DataFrame, columns: list[str], order: list[str], target: str = "produccion") -> DataFrame:
    """``fit`` with ``<column>_cb``: (target sum + prior) / (count + 1) over each category's earlier rows only.

    Rows come in the ``order`` given, nulls first. No row's own target enters its
    codes, so a model can learn from them without seeing it. Targets must be known;
    a null category has the prior. Other rows take the codes of
    :func:`fit_ordered_target`, which cover all of ``fit``.
    """
    from vinecast.operators.running import sums_before
    prior = _scalar(fit, F.avg(target))
    rows = reliable_checkpoint(fit.orderBy(*[F.col(c).asc_nulls_first() for c in order]).withColumn("_place", F.monotonically_increasing_id()))
    cells = rows.select("_place", F.col(target).alias("_y"), F.lit(1).alias("_one"),
                        F.posexplode(F.array(*[F.col(c).cast("string") for c in columns])).alias("_column", "_value"))
    before = sums_before(cells, ["_column", "_value"], ["_place"], {"_s": "_y", "_n": "_one"})
    code = F.when(F.col("_value").isNull(), F.lit(prior)).otherwise((F.col("_s") + F.lit(prior)) / (F.col("_n") + 1))
    codes = before.groupBy("_place").agg(F.array_sort(F.collect_list(F.struct("_column", code.alias("code")))).getField("code").alias("_codes"))
    return rows.join(codes, "_place").select(*fit.columns, *[F.col("_codes")[i].alias(f"{c}_cb") for i, c in enumerate(columns)])


def fit_count(fit: DataFrame, column: str, min_group_size: int = 20) -> FittedStep:
    """Fit-row count per category; categories under ``min_group_size`` share the
    pooled count of all such categories; unseen -> 0."""
    counts = _seen(fit, column).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    pooled = counts.agg(F.sum(F.when(F.col("n") < min_group_size, F.col("n"))).alias("pooled"))
    t = counts.crossJoin(F.broadcast(pooled)).select(
        F.col(column).alias(_KEY),
        F.when(F.col("n") < min_group_size, F.col("pooled")).otherwise(F.col("n")).alias("count"))
    return FittedStep("lookup", column, f"{column}_count", {"default": 0, "type": "bigint"}, t)


def fit_target_quantile(fit: DataFrame, column: str, target: str = "produccion",
                        q: float = 0.5, m: float = 1.0) -> FittedStep:
    """(n * category quantile + m * overall quantile) / (n + m); unseen -> overall."""
    from vinecast.operators.quantiles import exact_quantiles, grouped_quantiles
    rows = fit.where(F.col(target).isNotNull())
    qa = exact_quantiles(rows, target, [q])[0]
    counts = _seen(rows, column).groupBy(column).agg(F.count(target).alias("n"))
    stats = counts.join(grouped_quantiles(_seen(rows, column), [column], target, [q]), column) \
        .select(column, "n", F.col("q")[0].alias("qc"))
    t = _table(stats, column, value=(F.col("n") * F.col("qc") + F.lit(m * qa)) / (F.col("n") + F.lit(m)))
    return FittedStep("lookup", column, f"{column}_qe", {"default": qa, "type": "double"}, t)


def fit_random_effect(fit: DataFrame, column: str, target: str = "produccion") -> FittedStep:
    """Shrunken random intercept per category from one-way variance components."""
    rows = _seen(fit.where(F.col(target).isNotNull()), column)
    cats = rows.groupBy(column).agg(F.count(target).alias("nc"), F.avg(target).alias("mc"),
                                    (F.var_pop(target) * F.count(target)).alias("ssw"))
    totals = rows.agg(F.avg(target).alias("p")).first()
    p = totals.p
    comp = cats.agg(F.sum("nc").alias("N"), F.count(F.lit(1)).alias("C"), F.sum("ssw").alias("ssw"),
                    F.sum((F.col("mc") - F.lit(p)) ** 2).alias("ssb"), F.avg(1 / F.col("nc")).alias("inv")).first()
    s2 = comp.ssw / (comp.N - comp.C) if comp.N is not None and comp.N - comp.C > 0 else None
    if s2 is None or comp.C is None or comp.C < 2:
        t2 = 0.0
    else:
        t2 = max(0.0, comp.ssb / (comp.C - 1) - s2 * comp.inv)
    if s2 is None or t2 == 0.0:
        value = F.lit(0.0)
    else:
        value = F.col("nc") * t2 / (F.col("nc") * t2 + F.lit(s2)) * (F.col("mc") - F.lit(p))
    t = _table(cats, column, value=value)
    return FittedStep("lookup", column, f"{column}_re", {"default": 0.0, "type": "double"}, t)


# ---------------------------------------------------------------------------
# numeric steps


def fit_quantile_bins(fit: DataFrame, column: str, bins: int = 5, output: str | None = None) -> FittedStep:
    """Equal-frequency bins: edges at interpolated quantiles, repeated edges merged."""
    from vinecast.operators.quantiles import exact_quantiles
    probs = [i / bins for i in range(bins + 1)]
    edges = [e for e in exact_quantiles(fit, column, probs) if e is not None]
    merged = sorted(set(float(e) for e in edges))
    return FittedStep("bins", column, output or f"{column}_bin", {"edges": merged})


def fit_minmaxes(fit: DataFrame, columns: list[str]) -> list[FittedStep]:
    """Scale each column's range over the fit rows to 0..1; one scan serves all columns."""
    r = fit.agg(*[f(c) for c in columns for f in (F.min, F.max)]).first()
    return [FittedStep("minmax", c, f"{c}_mm", {"lo": r[2 * i], "hi": r[2 * i + 1]}) for i, c in enumerate(columns)]


def fit_minmax(fit: DataFrame, column: str) -> FittedStep:
    return fit_minmaxes(fit, [column])[0]


def fit_standard(fit: DataFrame, column: str) -> FittedStep:
    r = fit.agg(F.avg(column).alias("mean"), F.stddev_pop(column).alias("sd")).first()
    return FittedStep("standard", column, f"{column}_z", {"mean": r.mean, "sd": r.sd})


def yeo_johnson(x: Column, lam: float) -> Column:
    """The Yeo-Johnson transform of ``x`` with exponent ``lam``."""
    pos = F.log1p(x) if lam == 0 else (F.pow(x + 1, F.lit(lam)) - 1) / F.lit(lam)
    neg = -F.log1p(-x) if lam == 2 else -(F.pow(1 - x, F.lit(2 - lam)) - 1) / F.lit(2 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def _yj_loglik(values: DataFrame, column: str, lambdas: list[float]) -> list[tuple[float, float]]:
    x = F.col(column)
    log_term = F.sum(F.signum(x) * F.log1p(F.abs(x))).alias("lt")
    aggs = [F.var_pop(yeo_johnson(x, lam)).alias(f"v{i}") for i, lam in enumerate(lambdas)]
    r = values.agg(F.count(x).alias("n"), log_term, *aggs).first()
    out = []
    for i, lam in enumerate(lambdas):
        var = r[f"v{i}"]
        if var is None or var <= 0 or not math.isfinite(var):
            continue
        out.append((lam, -r.n / 2 * math.log(var) + (lam - 1) * r.lt))
    return out


def fit_yeo_johnson(fit: DataFrame, column: str, lo: float = -5.0, hi: float = 5.0,
                    tol: float = 1e-5) -> FittedStep:
    """Maximum-likelihood Yeo-Johnson exponent by successive grid refinement
    (each round one aggregate over the fit rows), then standardisation."""
    values = fit.where(F.col(column).isNotNull()).select(column)
    width, step = hi - lo, (hi - lo) / 40
    best = None
    while True:
        grid = [lo + i * step for i in range(int(round((hi - lo) / step)) + 1)]
        scores = _yj_loglik(values, column, grid)
        if not scores:
            best = 1.0
            break
        best = max(scores, key=lambda s: s[1])[0]
        # While the best exponent lies at an edge, the search moves on beyond it.
        if width and abs(best) < 100 and best in (scores[0][0], scores[-1][0]) and len(scores) > 1:
            lo, hi = (best - width, best + step) if best == scores[0][0] else (best - step, best + width)
            width, step = 2 * width, (hi - lo) / 40
            continue
        width = 0
        if step <= tol:
            break
        lo, hi, step = best - step, best + step, step / 20
    t = yeo_johnson(F.col(column), best)
    r = values.agg(F.avg(t).alias("mean"), F.stddev_pop(t).alias("sd")).first()
    return FittedStep("yeo_johnson", column, f"{column}_yj", {"lambda": best, "mean": r.mean, "sd": r.sd})
