"""Sources and sinks round-trip: delimited text renamed by position, the
forecast file, manifests and staged tables."""

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from vinecast.schema import HARVEST_COLUMNS
from vinecast.sources import export_forecast, read_harvest, read_manifest, write_manifest
from vinecast.sources.readers import read_harvest_text
from vinecast.sources.writers import read_forecast_file, sort_forecast


def test_pipe_delimited_panel_round_trip(spark, sf001, tmp_path):
    h = read_harvest(spark, sf001)
    upper = h.toDF(*[c.upper() if c != "campana" else "CAMPAÑA" for c in h.columns])
    path = str(tmp_path / "panel")
    (upper.coalesce(1).write.option("sep", "|").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_harvest_text(spark, path)
    assert back.columns == HARVEST_COLUMNS
    assert_same_rows(back.toPandas(), h.toPandas())


def test_forecast_file_is_sorted_and_reads_back(spark, sf001, tmp_path):
    prior = spark.read.parquet(f"{sf001}/prior_forecast.parquet")
    path = str(tmp_path / "forecast")
    export_forecast(prior, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == prior.count() and all(line.count("|") == 6 for line in lines)
    back = read_forecast_file(spark, path)
    expected = sort_forecast(prior).toPandas()
    assert_same_rows(back.toPandas(), expected, ordered=True)


def test_manifest_keeps_order(spark, tmp_path):
    names = [f"feature_{i}" for i in range(40, 0, -1)]
    write_manifest(spark, names, str(tmp_path / "m"))
    assert read_manifest(spark, str(tmp_path / "m")) == names


def test_malformed_numbers_become_null(spark, tmp_path):
    # Made-up rows for the test: one with text where numbers belong.
    path = tmp_path / "bad.txt"
    path.write_text("a|b|c|d|e|f|g|h|i|j|k\n21|1|2|3|600|32|1|0|0|x|1.5\n")
    df = read_harvest_text(spark, str(path))
    row = df.first()
    assert row.superficie is None and row.produccion == 1.5 and row.altitud == "600"
    assert df.where(F.col("campana") == 21).count() == 1
