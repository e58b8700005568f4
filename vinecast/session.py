"""Spark session and shared-storage helpers."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "vinecast") -> SparkSession:
    """A session configured for the library: AQE on, UTC clock, no web UI.

    ``shuffle_partitions`` suits small local runs; a cluster's own setting holds where it is not given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one only if none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is.
    A local scratch folder is created only when the session names none, as in
    single-machine runs and tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="vinecast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Folder for staged tables and models, the same in every session with one ``spark.checkpoint.dir``.

    Spark's own checkpoints go to a sub-folder that is new in each session.
    """
    own = ensure_checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    return (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/") + "/vinecast"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Stable folder for outputs derived from one input folder; each run adds a version there."""
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/data-{digest}"


def run_root(spark: SparkSession) -> str:
    """A fresh folder for the staged intermediates of one run."""
    return f"{storage_root(spark)}/run-{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and read it back.

    This cuts lineage and gives later steps a materialised, restartable input.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder (set up first if needed)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks: list, workers: int | None = None) -> list:
    """Run independent driver-side calls (each submitting its own Spark jobs) in
    threads, so small jobs of different fits overlap on the cluster."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers or min(len(tasks), 4)) as pool:
        return list(pool.map(lambda t: t(), tasks))
