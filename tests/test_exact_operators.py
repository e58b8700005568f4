"""Running sums, the fully grown tree and binned information, against plain restatements."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vinecast.operators.encoders import encode_by_earlier_rows, fit_yeo_johnson
from vinecast.operators.profile import describe_categorical, mutual_information


def test_earlier_rows_alone_enter_a_category_code(spark):
    rows = [("a", 1, 10.0), ("a", 2, 20.0), ("a", 3, 30.0), ("b", 2, 40.0), (None, 4, 50.0)]
    found = encode_by_earlier_rows(spark.createDataFrame(rows, "k string, i int, y double"), ["k"], ["i"], "y").orderBy("y").collect()
    assert [r.k_cb for r in found] == [30.0, 20.0, 20.0, 30.0, 30.0]


def test_binned_information_by_hand(spark):
    rows = [(float(i), float(i // 2), i % 3) for i in range(20)]
    found = mutual_information(spark.createDataFrame(rows, "y double, x double, c int"), {"x": F.col("x")}, ["c"], "y", bins=4).collect()
    bins = lambda values: [math.floor(4 * sum(w < v for w in values) / len(values)) for v in values]
    y = bins([r[0] for r in rows])
    for name, x in (("x", bins([r[1] for r in rows])), ("c", [r[2] for r in rows])):
        joint, px, py = Counter(zip(x, y)), Counter(x), Counter(y)
        wanted = sum(n / 20 * math.log(20 * n / (px[a] * py[b])) for (a, b), n in joint.items())
        assert math.isclose(next(r.mi for r in found if r.feature == name), wanted)


def test_null_text_columns_are_described(spark):
    found = describe_categorical(spark.createDataFrame([("x", None), ("x", None), (None, None)], "a string, b string"), ["a", "b"]).orderBy("column_name").collect()
    assert [tuple(r) for r in found] == [("a", 2, 1, "x", 2), ("b", 0, 0, None, 0)]


def test_power_exponent_is_found_beyond_the_first_range(spark):
    frame = spark.createDataFrame([(v ** (1 / 9),) for v in range(1, 60)], "x double")
    narrow, wide = (fit_yeo_johnson(frame, "x", lo=-end, hi=end).params["lambda"] for end in (3.0, 40.0))
    assert narrow > 3 and narrow == pytest.approx(wide, abs=0.01)
