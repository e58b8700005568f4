"""Hand-computed cases for the semantics that are easy to get subtly wrong."""

import math

import pytest
from pyspark.sql import functions as F

from vinecast.functions.scalar import array_std, range_midpoint, row_mean, row_std, row_sum
from vinecast.operators import encoders as E
from vinecast.operators import impute, panel, profile, validation, weather
from vinecast.schema import HARVEST_SCHEMA

HCOLS = HARVEST_SCHEMA.fieldNames()


def harvest(spark, rows):
    return spark.createDataFrame(rows, HARVEST_SCHEMA)


def row(campana, finca, area, prod, variedad=32, modo=1, zona=1, est=1, alt="600", tipo=0, color=0):
    return (campana, finca, zona, est, alt, variedad, modo, tipo, color, area, prod)


def test_range_midpoint(spark):
    df = spark.createDataFrame([("450-460",), ("600",), (" 620",), ("605 - 615",), ("600-610-620",),
                                ("s/d",), ("-5",), ("",), (None,)], "a string")
    got = [r.v for r in df.select(range_midpoint("a").alias("v")).collect()]
    assert got == [455.0, 600.0, 620.0, 610.0, 610.0, None, None, None, None]


def test_zero_altitude_and_area_become_null_then_filled(spark):
    df = harvest(spark, [row(20, 1, 0.0, 10.0, alt="0"), row(20, 2, 2.0, 10.0, alt="700")])
    out = impute.clean_panel(df).orderBy("id_finca").collect()
    assert out[0].altitud == 700.0 and out[0].superficie == 2.0


def test_cascade_uses_values_filled_at_earlier_levels(spark):
    # One zone, variety and mode. Farm A: 2, null, null. Farm B: 6. Farm C: null.
    rows = [row(19, 1, 2.0, 1.0), row(20, 1, None, 1.0), row(21, 1, None, 1.0),
            row(19, 2, 6.0, 1.0), row(19, 3, None, 1.0)]
    out = impute.clean_panel(harvest(spark, rows))
    by_farm = {r.id_finca: r.superficie for r in out.where("campana = 19").collect()}
    assert by_farm[1] == 2.0
    assert by_farm[3] == pytest.approx(3.0)   # (2 + 2 + 2 + 6) / 4, not (2 + 6) / 2


def test_farm_mean_area_counts_each_season_once(spark):
    rows = [row(19, 1, 1.0, 1.0, variedad=1), row(19, 1, 3.0, 1.0, variedad=2), row(20, 1, 10.0, 1.0)]
    out = panel.add_farm_area_features(harvest(spark, rows)).collect()
    assert {r.superficie_total for r in out} == {7.0}
    assert {(r.campana, r.sup_tot_camp_finca, r.n_var_camp_finca) for r in out} == {(19, 4.0, 2), (20, 10.0, 1)}


def test_lags_and_history_example(spark):
    rows = [row(19, 1, 2.0, 100.0), row(20, 1, 2.0, 300.0), row(22, 1, 2.0, None),
            row(19, 2, 1.0, 80.0), row(20, 2, 1.0, 40.0), row(21, 2, 1.0, 60.0), row(22, 2, 1.0, None)]
    out = panel.add_harvest_features(harvest(spark, rows))
    got = {(r.id_finca, r.campana): r for r in out.collect()}
    assert got[(1, 20)].prod_shift1 == 100 and got[(1, 20)].prod_shift2 == -1
    assert got[(1, 22)].prod_shift_avg == 200
    assert got[(2, 21)].prod_he_shift1 == 40
    assert got[(1, 19)].prod_he_var_mean_hist == -1 and got[(1, 19)].prod_he_var_std_hist == -1
    assert got[(1, 20)].prod_he_var_mean_hist == pytest.approx(32)
    assert got[(1, 20)].prod_he_var_std_hist == pytest.approx(40.0250, abs=1e-4)
    assert got[(2, 21)].prod_he_var_mean_hist == pytest.approx(33.6)
    assert got[(2, 21)].prod_he_var_std_hist == pytest.approx(34.8468, abs=1e-4)
    assert got[(2, 22)].prod_he_var_mean_hist == pytest.approx(54)
    assert got[(2, 22)].prod_he_var_std_hist == pytest.approx(51.9455, abs=1e-4)
    assert got[(1, 22)].produccion == -1     # forecast season's unknown target reads -1


def test_features_keep_rows_and_ignore_order(spark):
    rows = [row(s, f, 1.0 + f, 10.0 * s + f, variedad=v) for s in (19, 20, 21) for f in (1, 2, 3) for v in (4, 5)]
    rows += [rows[0]]                       # an exact repeat
    a = panel.add_harvest_features(harvest(spark, rows))
    b = panel.add_harvest_features(harvest(spark, list(reversed(rows))).repartition(3))
    assert a.count() == len(rows)
    def rounded(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert rounded(a) == rounded(b)


def test_later_target_change_leaves_earlier_features(spark):
    rows = [row(s, 1, 1.0, 10.0 * s) for s in (19, 20, 21)]
    changed = rows[:2] + [row(21, 1, 1.0, 999.0)]
    a = panel.add_harvest_features(harvest(spark, rows)).where("campana <= 20").drop("produccion")
    b = panel.add_harvest_features(harvest(spark, changed)).where("campana <= 20").drop("produccion")
    assert sorted(a.collect()) == sorted(b.collect())


def test_row_statistics(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    r = df.select(row_mean(["a", "b", "c"]).alias("m"), row_sum(["a", "b", "c"]).alias("s"),
                  row_std(["a", "b", "c"]).alias("d")).collect()
    assert (r[0].m, r[0].s) == (2.0, 4.0) and r[0].d == pytest.approx(math.sqrt(2))
    assert (r[1].m, r[1].s, r[1].d) == (None, 0.0, None)
    one = spark.range(1).select(array_std(F.array(F.lit(5.0))).alias("d")).first().d
    assert one is None


def test_monthly_rain_total(spark):
    from vinecast.schema import DAILY_WEATHER_SCHEMA
    names = DAILY_WEATHER_SCHEMA.fieldNames()

    def day(date, rain):
        vals = {n: None for n in names}
        vals.update(date=date, id_estacion=1, PrecipAmountLocalDayAvg=rain)
        return tuple(vals[n] for n in names)
    df = spark.createDataFrame([day(20200101, 0.5), day(20200102, None), day(20200103, 0.25),
                                day(20200201, None)], DAILY_WEATHER_SCHEMA)
    got = {r.month: r.SumTotalPrecipAmountLocalDay for r in weather.monthly_rollup(df).collect()}
    assert got == {1: 18.0, 2: 0.0}


def _hourly(spark, readings):
    from vinecast.schema import HOURLY_WEATHER_SCHEMA
    import datetime as dt
    rows = [(dt.datetime(2020, 1, d, h), 1, t, uv, None, None) for d, h, t, uv in readings]
    return spark.createDataFrame(rows, HOURLY_WEATHER_SCHEMA)


def test_temperature_bands_need_both_bands(spark):
    df = _hourly(spark, [(1, 3, 280.0, 0.0), (1, 12, 290.0, 1.0), (1, 16, 294.0, 2.0), (2, 13, 300.0, 0.0)])
    feats = weather.hourly_weather_features(df).first()
    assert [feats[f"{f}_month_1"] for f in weather.HOURLY_FAMILIES_TEMP] == [292.0] * 4
    ext = weather.temperature_extremes(df).first()
    assert (ext.max_12_to_16_temp_month_1, ext.min_1_to_5_temp_month_1) == (292.0, 280.0)


def test_light_hours(spark):
    df = _hourly(spark, [(1, 8, 280.0, 0.0), (1, 9, 280.0, 1.0), (1, 10, 280.0, 2.0), (1, 11, 280.0, None),
                         (2, 8, 280.0, 0.0)])
    days = weather.hourly_daily_summary(df).orderBy("date").collect()
    assert [d.light_readings for d in days] == [2, 0]


def test_quantile_rank_example(spark):
    fit = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0), (4, 60.0)], "c int, produccion double")
    step = E.fit_quantile_rank(fit, "c")
    apply = spark.createDataFrame([(1,), (2,), (3,), (4,), (9,), (None,)], "c int")
    got = [r.c_code for r in step.transform(apply).orderBy(F.col("c").asc_nulls_last()).collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 30.0, 30.0]


def test_threshold_and_above_mean_examples(spark):
    fit = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "c int, produccion double")
    t = [r.c_code for r in E.fit_threshold(fit, "c").transform(fit).orderBy("c").collect()]
    a = [r.c_above_mean for r in E.fit_above_mean(fit, "c").transform(fit).orderBy("c").collect()]
    assert t == [0, 1, 1] and a == [0, 0, 1]
    with pytest.raises(ValueError):
        E.fit_threshold(fit, "c", method="mode")


def test_unseen_categories(spark):
    fit = spark.createDataFrame([(1, 10.0), (2, 20.0), (2, 40.0)], "c int, produccion double")
    apply = spark.createDataFrame([(7,)], "c int")
    assert E.fit_ordinal(fit, "c").transform(apply).first().c_ord == -1
    assert E.fit_one_hot(fit, "c").transform(apply).first().c_onehot == [0, 0]
    b = E.fit_base_n(fit, "c").transform(apply).first()
    assert (b.c_ordinal, b.c_digits) == (0, [0, 0])
    assert E.fit_target(fit, "c").transform(apply).first().c_te == pytest.approx(70 / 3)
    assert E.fit_count(fit, "c").transform(apply).first().c_count == 0


def test_numbers_sort_as_numbers(spark):
    fit = spark.createDataFrame([(9, 1.0), (10, 1.0), (100, 1.0)], "c int, produccion double")
    got = [r.c_ord for r in E.fit_ordinal(fit, "c").transform(fit).orderBy("c").collect()]
    assert got == [0, 1, 2]


def test_yeo_johnson_maximises_likelihood(spark):
    import numpy as np
    xs = [0.3, 0.5, 0.8, 1.2, 2.0, 3.5, 6.0, 9.0, 15.0]
    fit = spark.createDataFrame([(x,) for x in xs], "x double")
    lam = E.fit_yeo_johnson(fit, "x").params["lambda"]

    def loglik(l):
        x = np.array(xs)
        t = np.log1p(x) if abs(l) < 1e-12 else ((x + 1) ** l - 1) / l
        return -len(x) / 2 * np.log(t.var()) + (l - 1) * np.sum(np.log1p(x))
    grid = np.linspace(-3, 3, 60001)
    best = grid[np.argmax([loglik(g) for g in grid])]
    assert lam == pytest.approx(best, abs=2e-4)


def test_cramers_v_example(spark):
    rows = [("a", "x")] * 2 + [("b", "x"), ("b", "y")] + [("c", "y")] * 2
    df = spark.createDataFrame(rows, "p string, q string")
    got = {(r.col_a, r.col_b): r for r in profile.categorical_association(df, ["p", "q"]).collect()}
    assert got[("p", "q")].chi2 == pytest.approx(4.0)
    assert got[("p", "q")].v_squared == 0.67


def test_fold_sizes(spark):
    df = spark.createDataFrame([(s,) for s in range(14, 23)], "campana int")
    t = validation.fold_table(df, [19, 20, 21], lambda s, k: s < k, lambda s, k: s == k)
    got = {(r.fold, r.role): r.rows for r in t.collect()}
    assert [got[(k, "train")] for k in (19, 20, 21)] == [5, 6, 7]
    assert [got[(k, "test")] for k in (19, 20, 21)] == [1, 1, 1]


def test_rmse_and_mape(spark):
    df = spark.createDataFrame([(10.0, 13.0, 1.0), (20.0, 16.0, 1.0)], "produccion double, prediction double, superficie double")
    m = validation.forecast_metrics(df).first()
    assert m.rmse == pytest.approx(math.sqrt(12.5)) and m.mape == pytest.approx(0.25)


def test_export_rounding_works_on_the_binary_value(spark):
    from vinecast.functions.scalar import round_measures
    # 1.015 * 100 is 101.4999... in binary, so it rounds down, unlike decimal
    # half-up rounding; 2.675 * 100 is exactly 267.5 and goes to the even 268.
    got = spark.range(1).select(round_measures(F.lit(1.015)).alias("r"), round_measures(F.lit(2.675)).alias("s"),
                                F.round(F.lit(1.015), 2).alias("half_up")).first()
    assert (got.r, got.s, got.half_up) == (1.01, 2.68, 1.02)


def test_frame_helpers(spark):
    from vinecast.operators import frames
    df = spark.createDataFrame([(19, 1.0, "a"), (20, 0.0, None), (21, 2.0, "c")], "campana int, `Sup-A` double, t string")
    assert frames.normalize_names(df).columns == ["campana", "sup_a", "t"]
    assert frames.select_family(df, like="Sup").columns == ["Sup-A"]
    assert frames.select_family(df, dtype="string", drop=True).columns == ["campana", "Sup-A"]
    train, test = frames.holdout_split(df, 20)
    assert (train.count(), test.count()) == (2, 1)
    train, _ = frames.holdout_split(df, 20, earlier_only=True)
    assert train.count() == 1
    assert frames.filter_valid_rows(df, positive=["Sup-A"], not_null=["t"]).count() == 2
    assert frames.union_slices([df, df]).count() == 6
    assert frames.top_rows(df, [F.col("Sup-A").desc()], 1).first().campana == 21


@pytest.mark.parametrize("accuracy", [1_000_000, 50])
def test_exact_quantiles_match_numpy(spark, accuracy):
    import numpy as np
    from vinecast.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(7)
    # Heavy ties (a third of the values are 0) plus a continuous tail and nulls.
    values = [0.0] * 700 + [float(v) for v in rng.normal(50, 20, 1400)] + [None] * 30
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0, 0.2, 0.25, 0.5, 0.75, 0.9, 1]
    got = exact_quantiles(df, "x", probs, accuracy=accuracy)
    want = np.percentile([v for v in values if v is not None], [p * 100 for p in probs])
    assert got == pytest.approx(list(want), rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("accuracy", [1_000_000, 50])
def test_grouped_quantiles_match_numpy(spark, accuracy):
    import numpy as np
    from vinecast.operators.quantiles import grouped_quantiles
    rng = np.random.default_rng(11)
    rows = [("hot", 0.0)] * 900 + [("hot", float(v)) for v in rng.normal(10, 3, 600)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 3.0)] + [("wide", float(v)) for v in rng.exponential(100, 333)]
    rows += [("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.25, 0.5, 0.75]
    got = {r.g: r.q for r in grouped_quantiles(df, ["g"], "x", probs, accuracy=accuracy).collect()}
    for g in ("hot", "one", "two", "wide"):
        vals = [x for k, x in rows if k == g and x is not None]
        assert got[g] == pytest.approx(list(np.percentile(vals, [25, 50, 75])), rel=1e-12, abs=1e-9)


def test_threshold_by_median(spark):
    fit = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 100.0), (2, 3.0), (2, 4.0)], "c int, produccion double")
    got = [r.c_code for r in E.fit_threshold(fit, "c", method="median").transform(
        spark.createDataFrame([(1,), (2,)], "c int")).orderBy("c").collect()]
    assert got == [0, 1]    # overall median 3; category medians 2 and 3.5


def test_knn_matches_brute_force(spark):
    import numpy as np
    from vinecast.operators.neighbours import knn_mean
    rng = np.random.default_rng(3)
    train = [(float(a), float(b), float(y)) for a, b, y in rng.normal(0, 1, (300, 3)) * [10, 1, 5]]
    train += [(0.0, 0.0, 7.0)] * 40             # a hot spot of identical rows
    test = [(i, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(0, 1, (40, 2)) * [10, 1])]
    tr = spark.createDataFrame(train, "a double, b double, y double")
    te = spark.createDataFrame(test, "qid long, a double, b double")
    got = {r.qid: r.prediction for r in knn_mean(tr, te, ["a", "b"], "y", "qid", k=10, rows_per_cell=20).collect()}
    X = np.array([(a, b) for a, b, _ in train]); Y = np.array([y for *_, y in train])
    for qid, a, b in test:
        d = np.sqrt(((X - [a, b]) ** 2).sum(axis=1))
        order = np.argsort(d, kind="stable")
        kth = d[order[9]]
        # Any choice among rows tied at the 10th distance is allowed.
        strict = Y[d < kth - 1e-12]
        ties = np.sort(Y[np.abs(d - kth) <= 1e-12])
        need = 10 - len(strict)
        lo = (strict.sum() + ties[:need].sum()) / 10
        hi = (strict.sum() + ties[-need:].sum()) / 10
        assert lo - 1e-9 <= got[qid] <= hi + 1e-9


def test_neighbours_of_wide_rows(spark):
    import numpy as np
    from vinecast.operators.neighbours import knn_pairs
    rng = np.random.default_rng(4)
    points = rng.normal(0, 1, (3000, 3)) @ rng.normal(0, 500, (3, 14)) + rng.normal(0, 1, (3000, 14))
    names = [f"f{i}" for i in range(14)]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], ["id", *names])
    pairs = knn_pairs(df, df.where("id % 50 = 0"), names, "id", 5, train_id="id", exclude_self=True, rows_per_cell=100)
    got = {}
    for r in pairs.collect():
        got.setdefault(r.id, []).append((r._d, r._rid))
    assert len(got) == 60
    for q, found in got.items():
        d = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        assert [i for _, i in sorted(found)] == [i for i in np.argsort(d) if i != q][:5]


def test_neighbours_over_many_small_cells(spark):
    import numpy as np
    from vinecast.operators.neighbours import cells, knn_pairs
    rng = np.random.default_rng(8)
    points = rng.normal(0, 1, (4000, 4)) * [5, 4, 3, 1]
    points[:1500, 0] = 2.0                      # many ties on the widest axis
    points[1500:1800] = [1.0, 1.0, 1.0, 1.0]    # copies
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, a double, b double, c double, d double")
    asked = df.where("id % 40 = 0").unionByName(df.limit(1).selectExpr("-1L AS id", "900D AS a", "b", "c", "d"))
    pairs = knn_pairs(df, asked, ["a", "b", "c", "d"], "id", 7, train_id="id", exclude_self=True, rows_per_cell=50)
    got = {}
    for r in pairs.collect():
        got.setdefault(r.id, []).append((r._d, r._rid))
    for r in asked.collect():
        d = np.sqrt(((points - [r.a, r.b, r.c, r.d]) ** 2).sum(axis=1))
        want = sorted((x, i) for i, x in enumerate(d) if i != r.id)[:7]
        assert [i for _, i in sorted(got[r.id])] == [i for _, i in want]

    rows = df.selectExpr("true AS _train", "id AS _id", "array(a, b, c, d) AS _v", "0D AS _y", "CAST(NULL AS string) AS _parent", "'0' AS _node")
    placed, levels = cells(rows, 4, 50)
    sizes = placed.groupBy("_node").count().toPandas()["count"]
    assert placed.count() == 4000 and len(levels) > 2
    assert sorted(sizes)[-2] <= 50 and sizes.max() == 300


def test_local_outlier_factor_matches_definition(spark):
    import numpy as np
    from vinecast.operators.neighbours import local_outlier_factor
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(0, 1, (60, 2)), [[8.0, 8.0]]])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "id long, a double, b double")
    got = {r.id: r.lof for r in local_outlier_factor(df, df, ["a", "b"], "id", "id", k=5).collect()}
    # Brute-force reference: neighbours exclude the row itself for training rows.
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    nn = np.argsort(d, axis=1, kind="stable")[:, :5]
    kd = d[np.arange(len(pts))[:, None], nn].max(axis=1)
    reach = np.maximum(kd[nn], d[np.arange(len(pts))[:, None], nn])
    lrd = 1 / (reach.mean(axis=1) + 1e-10)
    want = lrd[nn].mean(axis=1) / lrd
    for i in range(len(pts)):
        assert got[i] == pytest.approx(want[i], rel=1e-9)
    assert got[60] > 1.5 and np.median(list(got.values())) < 1.5


def test_lags_over_a_hot_group_of_copies(spark):
    # Season 20 repeated many times: copies look back to each other.
    rows = [row(19, 1, 1.0, 10.0)] + [row(20, 1, 1.0, 20.0)] * 500 + [row(21, 1, 1.0, 30.0)]
    out = panel.add_harvest_lags(harvest(spark, rows)).select("campana", "prod_shift1", "prod_shift2").collect()
    got = sorted((r.campana, r.prod_shift1, r.prod_shift2) for r in out)
    want = sorted([(19, -1.0, -1.0), (20, 10.0, -1.0), (20, 20.0, 10.0)] + [(20, 20.0, 20.0)] * 498
                  + [(21, 20.0, 20.0)])
    assert got == want
