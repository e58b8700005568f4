"""Column and row selection helpers used by the jobs and available to callers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_names(df: DataFrame, upper: bool = False) -> DataFrame:
    """Lower-case column names and turn '-' into '_' (or upper-case them for export)."""
    mapping = {c: (c.upper() if upper else c.lower().replace("-", "_")) for c in df.columns}
    return df.withColumnsRenamed(mapping)


def select_family(df: DataFrame, like: str | None = None, names: list[str] | None = None,
                  dtype: str | None = None, keep: list[str] | None = None, drop: bool = False) -> DataFrame:
    """Keep (or with ``drop`` remove) the columns whose name contains ``like``
    (case-sensitive), that are listed in ``names``, or whose Spark type is
    ``dtype``; ``keep`` columns always stay."""
    def chosen(field) -> bool:
        return ((like is not None and like in field.name)
                or (names is not None and field.name in names)
                or (dtype is not None and field.dataType.simpleString() == dtype))
    keep = keep or []
    cols = [f.name for f in df.schema.fields
            if f.name in keep or (chosen(f) != drop)]
    return df.select(*cols)


def filter_months(df: DataFrame, months=(1, 2, 3, 4, 5, 6), col: str = "month") -> DataFrame:
    """Rows of the listed calendar months (by default the weather known at forecast time)."""
    return df.where(F.col(col).isin(list(months)))


def filter_seasons(df: DataFrame, lo: int, hi: int, col: str = "campana") -> DataFrame:
    """Rows with ``lo <= season <= hi``."""
    return df.where(F.col(col).between(lo, hi))


def holdout_split(df: DataFrame, test_season: int = 21, earlier_only: bool = False,
                  col: str = "campana") -> tuple[DataFrame, DataFrame]:
    """(train, test): test is the season; train is every other season, or with
    ``earlier_only`` only the seasons before it."""
    test = df.where(F.col(col) == test_season)
    train = df.where(F.col(col) < test_season) if earlier_only else df.where(F.col(col) != test_season)
    return train, test


def filter_valid_rows(df: DataFrame, positive: list[str] = (), not_null: list[str] = (),
                      condition: Column | None = None) -> DataFrame:
    """Rows whose ``positive`` columns are above 0, ``not_null`` columns known,
    and that meet ``condition``."""
    preds = [F.col(c) > 0 for c in positive] + [F.col(c).isNotNull() for c in not_null]
    if condition is not None:
        preds.append(condition)
    return df.where(reduce(lambda a, b: a & b, preds)) if preds else df


def union_slices(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def top_rows(df: DataFrame, order: list[Column | str], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order`` (a top-k report)."""
    return df.orderBy(*order).limit(k)
