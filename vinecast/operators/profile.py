"""Table profiles and statistics, each one or two distributed aggregates.

Wide results (one value per column) are computed as a single aggregate row and
unpivoted; per-group statistics are ``groupBy`` aggregates. Percentiles are
Spark's exact ``percentile`` (linear interpolation between order statistics).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinecast.operators.running import sums_before
from vinecast.session import reliable_checkpoint


def _unpivot_struct(row_df: DataFrame, names: list[str], fields: dict[str, callable]) -> DataFrame:
    """Turn one wide aggregate row into one row per name via an array of structs."""
    structs = [F.struct(F.lit(n).alias("column_name"), F.lit(i + 1).alias("position"),
                        *[fn(n).alias(k) for k, fn in fields.items()])
               for i, n in enumerate(names)]
    return row_df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, Spark type, row count, nulls, distinct non-null values."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
    row = df.agg(*aggs)
    types = {c: df.schema[c].dataType.simpleString() for c in cols}
    idx = {c: i for i, c in enumerate(cols)}
    out = _unpivot_struct(row, cols, {
        "data_type": lambda n: F.lit(types[n]),
        "rows": lambda n: F.col("_rows"),
        "nulls": lambda n: F.col(f"_n{idx[n]}"),
        "distinct_values": lambda n: F.col(f"_d{idx[n]}"),
    })
    return out.select(F.lit(table_name).alias("table_name"), "column_name", F.col("position").cast("int"),
                      "data_type", "rows", "nulls", "distinct_values")


def null_report(df: DataFrame, by: str = "campana") -> DataFrame:
    """Nulls per column and value of ``by``."""
    cols = [c for c in df.columns if c != by]
    per = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                             *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)]
    out = per.select(by, "rows", F.explode(F.array(*structs)).alias("s"))
    return out.select(F.col("s.column_name").alias("column_name"), by, "rows", F.col("s.nulls").alias("nulls"),
                      (F.col("s.nulls") * 100.0 / F.col("rows")).alias("null_pct"))


def duplicate_counts(df: DataFrame, table_name: str, keys: list[str] | None) -> DataFrame:
    """Rows, distinct key combinations (null equals null) and surplus rows.

    Whole rows are told apart by 128 bits of hashes, so that no task holds wide rows
    in memory. Hashes skip nulls, so the places of the nulls are hashed as well.
    """
    values = [*df.columns, *[F.isnull(c) for c in df.columns]]
    cols = keys or [F.xxhash64(*values).alias("_h1"), F.xxhash64(F.lit("second"), *reversed(values)).alias("_h2")]
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(F.sum("_c").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")).select(
        F.lit(table_name).alias("table_name"), F.lit(",".join(keys) if keys else "*").alias("key_columns"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "distinct_keys",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("surplus"))


def long_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) pairs for the listed numeric columns."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    return df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Moments come from one aggregate over all columns; quartiles from
    :func:`exact_quantiles`, which never holds a whole column in one task.
    """
    from vinecast.operators.quantiles import grouped_quantiles
    long = long_numeric(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = grouped_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    return stats.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"), "max")


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties: smallest) and its count."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    long = df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    # A null value keeps its column in the result with a count of 0.
    counts = long.groupBy("column_name", "value").agg(F.count("value").alias("n"))
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count("value").alias("unique_values"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"), F.max("n").alias("freq"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are known."""
    pairs = [(a, b) for a in cols for b in cols]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxy(y, x).alias(f"sxy{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        n, sxy, sxx, syy = (F.col(f"{p}{i}") for p in ("n", "sxy", "sxx", "syy"))
        corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.alias("n"), corr.alias("corr")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def target_correlation(df: DataFrame, features: dict[str, Column], target: str = "produccion") -> DataFrame:
    """Correlation of each feature expression with the target, ranked by |corr|."""
    y = F.col(target).cast("double")
    names = list(features)
    aggs = []
    for i, n in enumerate(names):
        x = features[n].cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxy(y, x).alias(f"sxy{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, n in enumerate(names):
        cnt, sxy, sxx, syy = (F.col(f"{p}{i}") for p in ("n", "sxy", "sxx", "syy"))
        corr = F.when((cnt >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        structs.append(F.struct(F.lit(n).alias("feature"), cnt.alias("n"), corr.alias("corr")))
    out = row.select(F.explode(F.array(*structs)).alias("s")).select("s.*").withColumn("abs_corr", F.abs("corr"))
    # One row per feature: a window over this small table is bounded by the column count.
    # Ranking on |corr| to 12 decimals keeps equal correlations tied whatever
    # the summation order, so the name decides between them.
    w = Window.orderBy(F.round("abs_corr", 12).desc_nulls_last(), F.col("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def histogram(values: DataFrame, value: str = "v", bins: int = 10) -> DataFrame:
    """Equal-width bin counts of ``value``; every bin appears, the last is closed."""
    stats = values.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), 1).otherwise(
        F.least(F.floor((F.col(value) - F.col("lo")) / w) + 1, F.lit(bins))).cast("int")
    counted = values.crossJoin(F.broadcast(stats)).select(b.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"))
    grid = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = grid.crossJoin(F.broadcast(stats)).select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(
            F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("upper"))
    return edges.join(counted, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def box_summary(df: DataFrame, value: str = "produccion", group: str = "variedad") -> DataFrame:
    from vinecast.operators.quantiles import grouped_quantiles
    rows = df.where(F.col(value).isNotNull())
    n = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"))
    q = n.join(grouped_quantiles(rows, [group], value, [0.25, 0.5, 0.75], out="_q"), group)
    q = q.select(group, "rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    j = rows.join(q.select(group, "q1", "q3", "iqr"), group)
    lo_f, hi_f = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    wh = j.groupBy(group).agg(F.min(F.when(v >= lo_f, v)).alias("whisker_low"),
                              F.max(F.when(v <= hi_f, v)).alias("whisker_high"))
    j2 = rows.join(wh, group)
    out_n = j2.groupBy(group).agg(F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high")))
                                  .alias("outliers"))
    return q.join(wh, group).join(out_n, group).select(
        group, "rows", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers")


def categorical_association(df: DataFrame, cols: list[str]) -> DataFrame:
    """Chi-squared and squared Cramér's V for each ordered pair of categorical columns.

    chi2 = sum over observed cells of o^2 / e, minus n (empty cells contribute
    their expected count, which this identity includes). 2 x 2 tables use the
    continuity correction, enumerating their four cells from the margins.
    """
    # One scan: each row emits one (pair, x, y) cell per column pair, combined
    # map-side before the shuffle, so only distinct cells move.
    structs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.col(a).cast("string").alias("x"), F.col(b).cast("string").alias("y"))
               for a in cols for b in cols]
    cells = df.select(F.explode(F.array(*structs)).alias("s")).select("s.*") \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull()) \
        .groupBy("col_a", "col_b", "x", "y").agg(F.count(F.lit(1)).alias("o"))
    cells = reliable_checkpoint(cells)
    pk = ["col_a", "col_b"]
    rowm = cells.groupBy(*pk, "x").agg(F.sum("o").alias("rt"))
    colm = cells.groupBy(*pk, "y").agg(F.sum("o").alias("ct"))
    tot = cells.groupBy(*pk).agg(F.sum("o").alias("n"), F.count_distinct("x").alias("r"),
                                 F.count_distinct("y").alias("k"))
    full = cells.join(rowm, [*pk, "x"]).join(colm, [*pk, "y"]).join(tot, pk)
    e = F.col("rt") * F.col("ct") / F.col("n")
    general = full.groupBy(*pk).agg(F.sum(F.col("o") * F.col("o") / e).alias("s"), F.first("n").alias("n"))
    general = general.select(*pk, (F.col("s") - F.col("n")).alias("chi2_plain"))
    # Two-by-two tables: all four cells from the margins, observed or not.
    small = tot.where((F.col("r") == 2) & (F.col("k") == 2)).select(*pk, "n")
    grid = small.join(rowm, pk).join(colm, pk)
    grid = grid.join(cells, [*pk, "x", "y"], "left").withColumn("o", F.coalesce("o", F.lit(0)))
    e2 = F.col("rt") * F.col("ct") / F.col("n")
    yates = grid.groupBy(*pk).agg(
        F.sum(F.greatest(F.abs(F.col("o") - e2) - 0.5, F.lit(0.0)) ** 2 / e2).alias("chi2_yates"))
    out = tot.join(general, pk).join(yates, pk, "left")
    chi2 = F.when((F.col("r") == 2) & (F.col("k") == 2), F.col("chi2_yates")).otherwise(F.col("chi2_plain"))
    denom = F.col("n") * (F.least("r", "k") - 1)
    v2 = F.when(F.least("r", "k") > 1, F.col("chi2") / denom)
    return out.withColumn("chi2", chi2).select(
        *pk, F.col("n").cast("bigint"), "chi2", F.round(v2, 2).alias("v_squared"),
        F.round(F.sqrt(v2), 2).alias("v"))


def ten_bins(long: DataFrame, key: str = "feature", value: str = "value", out: str = "bin",
             bins: int = 10) -> DataFrame:
    """Equal-frequency bin of each value within its key: with r its minimum rank
    among the key's m non-null values, bin = floor(bins (r - 1) / m) + 1.

    Ranks are running sums of the counts of distinct values, so no task ranks a whole column."""
    counts = long.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = sums_before(counts, [key], [value], {"_before": "_c"})
    ranked = ranked.join(counts.groupBy(key).agg(F.sum("_c").alias("_m")), key).withColumn("_r", F.col("_before") + 1)
    ranked = ranked.select(key, value, (F.floor(bins * (F.col("_r") - 1) / F.col("_m")) + 1).cast("int").alias(out))
    return long.join(ranked, [key, value], "left")


def mutual_information(df: DataFrame, numeric: dict[str, Column], categorical: list[str],
                       target: str = "produccion", bins: int = 10) -> DataFrame:
    """Binned mutual information (nats) between each column and the target."""
    rows = df.where(F.col(target).isNotNull()).withColumn("_rid", F.monotonically_increasing_id())
    rows = reliable_checkpoint(rows)
    ylong = rows.select("_rid", F.lit("_y").alias("feature"), F.col(target).cast("double").alias("value"))
    ybins = ten_bins(ylong, bins=bins).select("_rid", F.col("bin").alias("ybin"))
    structs = [F.struct(F.lit(n).alias("feature"), e.cast("double").alias("value"), F.lit(False).alias("cat"))
               for n, e in numeric.items()]
    structs += [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), F.lit(True).alias("cat"))
                for c in categorical]
    long = rows.select("_rid", F.explode(F.array(*structs)).alias("s")).select("_rid", "s.*") \
        .where(F.col("value").isNotNull())
    num = ten_bins(long.where(~F.col("cat")), bins=bins).select("_rid", "feature", F.col("bin").cast("double").alias("xbin"))
    cat = long.where(F.col("cat")).select("_rid", "feature", F.col("value").alias("xbin"))
    xb = num.unionByName(cat).join(ybins, "_rid")
    joint = xb.groupBy("feature", "xbin", "ybin").agg(F.count(F.lit(1)).alias("nxy"))
    wf = Window.partitionBy("feature")
    joint = joint.withColumns({
        "n": F.sum("nxy").over(wf),
        "nx": F.sum("nxy").over(Window.partitionBy("feature", "xbin")),
        "ny": F.sum("nxy").over(Window.partitionBy("feature", "ybin")),
    })
    term = (F.col("nxy") / F.col("n")) * F.log(F.col("nxy") * F.col("n") / (F.col("nx") * F.col("ny")))
    mi = joint.groupBy("feature").agg(F.first("n").alias("rows"), F.sum(term).alias("mi"))
    names = list(numeric) + categorical
    allf = df.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    out = allf.join(mi, "feature", "left").select("feature", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                                                  F.coalesce("mi", F.lit(0.0)).alias("mi"))
    # Equal columns can differ in the last digits of their sums.
    w = Window.orderBy(F.round("mi", 9).desc(), F.col("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def approx_profile(df: DataFrame) -> DataFrame:
    """Exact rows and nulls; approximate distinct counts and quartiles per column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    kinds = {}
    for i, c in enumerate(cols):
        t = df.schema[c].dataType.typeName()
        # Readings without a zone count from 1970 on their own clock, whatever the session's.
        x = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{c}`)") if t == "timestamp_ntz" else \
            F.unix_micros(c) if t == "timestamp" else F.col(c)
        numeric = t in ("integer", "long", "double", "float", "short", "byte") or t.startswith("timestamp")
        kinds[c] = numeric
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
                 F.approx_count_distinct(F.col(c), 0.02).alias(f"_d{i}")]
        if numeric:
            aggs.append(F.percentile_approx(x.cast("double"), [0.25, 0.5, 0.75], 10000).alias(f"_q{i}"))
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        q = F.col(f"_q{i}") if kinds[c] else F.array(*[F.lit(None).cast("double")] * 3)
        structs.append(F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                                F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").alias("approx_distinct"),
                                q[0].alias("approx_q25"), q[1].alias("approx_q50"), q[2].alias("approx_q75")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
