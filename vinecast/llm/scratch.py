"""Intermediate tables of one run, written to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vinecast.session import run_root


class Scratch:
    """A fresh shared folder; its tables outlive lost executors and can be dropped one by one."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = run_root(spark)

    def path(self) -> str:
        return f"{self.root}/{uuid.uuid4().hex}"

    def keep(self, df: DataFrame, codec: str = "snappy") -> DataFrame:
        """Write ``df`` and read it back, which cuts its lineage."""
        path = self.path()
        df.write.option("compression", codec).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Remove a table that ``keep`` of this object has written."""
        jvm = self.spark.sparkContext._jvm
        folders = {f.rsplit("/", 1)[0] for f in df.inputFiles()}
        for folder in folders:
            if folder.rsplit("/", 2)[-2] == self.root.rsplit("/", 1)[-1]:
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
