"""Readers and writers: declared-schema scans, staged tables, manifests, forecasts."""

from vinecast.sources.readers import (
    read_table, read_harvest, read_daily_weather, read_hourly_weather,
    read_prior_forecast, read_delimited,
)
from vinecast.sources.versions import (
    content_stamp, latest_version, new_version, read_parts, replace_part, write_version, write_whole,
)
from vinecast.sources.writers import (
    write_features, write_manifest, read_manifest, export_forecast, read_forecast_file,
)

__all__ = [
    "read_table", "read_harvest", "read_daily_weather", "read_hourly_weather",
    "read_prior_forecast", "read_delimited", "write_features", "write_manifest",
    "read_manifest", "export_forecast", "read_forecast_file",
    "content_stamp", "latest_version", "new_version", "read_parts", "replace_part", "write_version", "write_whole",
]
