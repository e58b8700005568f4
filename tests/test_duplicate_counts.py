"""Surplus rows of a whole table: exact for nulls and signed zeros, without wide rows as grouping keys."""

from vinecast.operators.profile import duplicate_counts


def test_whole_rows_differ_by_the_places_of_their_nulls(spark):
    rows = spark.createDataFrame([(1, None, 0.0), (None, 1, 0.0), (None, 1, -0.0), (1, 1, None), (1, 1, float("nan")), (1, 1, float("nan"))],
                                 "a int, b int, c double")
    found = duplicate_counts(rows, "t", None).first()
    assert (found.key_columns, found["rows"], found.distinct_keys, found.surplus) == ("*", 6, 4, 2)


def test_whole_rows_are_grouped_by_short_keys(spark, capsys):
    wide = spark.range(10).selectExpr(*[f"cast(id + {i} as string) AS column_{i}" for i in range(30)])
    duplicate_counts(wide, "t", None).explain("formatted")
    keys = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Keys")]
    assert keys and not any("column_" in line and "xxhash64" not in line for line in keys)
