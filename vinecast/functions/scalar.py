"""Built-in column expressions: everything here stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned decimal number: digits with an optional fraction, or a bare fraction.
_UNSIGNED_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def range_midpoint(col: Column | str) -> Column:
    """Parse a number or a range of numbers written as text into their mean.

    ``'605-615'``, ``'605 - 615'`` and ``'600-610-620'`` give the mean of the
    parts; ``' 620'`` gives 620. If any part is not an unsigned decimal number
    (``'s/d'``, ``'-5'``, an empty string) the result is null, as is null input.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.transform(F.split(F.trim(c), "-"), lambda p: F.trim(p))
    valid = F.forall(parts, lambda p: p.rlike(_UNSIGNED_DECIMAL))
    total = F.aggregate(parts, F.lit(0.0), lambda acc, p: acc + p.cast("double"))
    return F.when(c.isNotNull() & valid, total / F.size(parts))


def parse_compact_date(col: Column | str) -> Column:
    """An integer ``yyyyMMdd`` as a date (null when it is not a valid day)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c.cast("string"), F.lit("yyyyMMdd")).cast("date")


def season_of_year(col: Column | str) -> Column:
    """Calendar year to the two-digit season key (2019 -> 19)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(c, F.lit(2000)).cast("int")


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def row_mean(cols) -> Column:
    """Mean across columns, skipping nulls; null when all are null."""
    arr = F.filter(F.array(*[c.cast("double") for c in _cols(cols)]), lambda x: x.isNotNull())
    return array_mean(arr)


def row_sum(cols) -> Column:
    """Sum across columns, skipping nulls; 0 when all are null."""
    return F.aggregate(F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in _cols(cols)]),
                       F.lit(0.0), lambda acc, x: acc + x)


def row_std(cols) -> Column:
    """Sample standard deviation across columns, skipping nulls; null under two values."""
    arr = F.filter(F.array(*[c.cast("double") for c in _cols(cols)]), lambda x: x.isNotNull())
    return array_std(arr)


def array_sum(arr: Column) -> Column:
    """Sum of the non-null elements of an array; 0 when none."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def array_mean(arr: Column) -> Column:
    """Mean of the non-null elements of an array; null when none."""
    vals = F.filter(arr, lambda x: x.isNotNull())
    n = F.size(vals)
    return F.when(n > 0, F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / n)


def array_std(arr: Column) -> Column:
    """Sample standard deviation of the non-null elements; null under two values.

    Two passes over the (short) array: the mean first, then squared deviations.
    """
    vals = F.filter(arr, lambda x: x.isNotNull())
    n = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / n
    ss = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n >= 2, F.sqrt(ss / (n - 1)))


def safe_log(col: Column | str) -> Column:
    """Natural log; null for null or non-positive input."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, F.log(c))


def safe_log1p(col: Column | str) -> Column:
    """ln(1 + x); null for null input or x below 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c >= 0, F.log1p(c))


def round_half_away(col: Column | str, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, hour, date and full month name of a timestamp (no zone shift)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {"year": F.year(c), "month": F.month(c), "hour": F.hour(c), "date": F.to_date(c),
            "month_name": F.date_format(c, "MMMM")}


def rate_to_total(col: Column | str, hours: int = 24) -> Column:
    """An hourly-rate mean turned into a period total (24 for a day, 12 for a half day)."""
    c = F.col(col) if isinstance(col, str) else col
    return c * F.lit(hours)


def row_max(cols) -> Column:
    """Largest non-null value across columns."""
    return F.greatest(*_cols(cols))


def round_measures(col: Column | str, places: int = 2) -> Column:
    """Round as the exported forecast does: scale, round half to even on the
    scaled binary value, scale back (so 1.015 gives 1.01)."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
