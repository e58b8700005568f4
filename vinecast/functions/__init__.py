"""Column expressions used across the operators."""

from vinecast.functions.scalar import (
    range_midpoint, parse_compact_date, season_of_year, row_mean, row_sum, row_std,
    safe_log, safe_log1p, round_half_away, array_mean, array_sum, array_std, calendar_parts,
    rate_to_total, row_max, round_measures,
)

__all__ = [
    "range_midpoint", "parse_compact_date", "season_of_year", "row_mean", "row_sum",
    "row_std", "safe_log", "safe_log1p", "round_half_away", "array_mean", "array_sum",
    "array_std", "calendar_parts", "rate_to_total", "row_max", "round_measures",
]
