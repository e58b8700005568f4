"""vinecast: panel-data feature engineering and harvest forecasting on Spark.

The package turns an entity-by-season harvest panel and the daily and hourly
readings of the weather stations behind it into model-ready features, then
trains, backtests and applies regression models, all as Spark DataFrame plans.

Layout:

* ``sources``   - readers with declared schemas and writers for tables,
                  manifests and the forecast file.
* ``functions`` - column expressions (parsing, row statistics, safe math).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: imputation,
                  panel windows, weather roll-ups, encoders, models, profiles.
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` - the incremental daily roll-up of hourly readings.
"""

__version__ = "0.1.0"
