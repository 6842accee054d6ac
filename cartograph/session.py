"""Spark session settings the library is tuned for."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cartograph") -> SparkSession:
    """A local session with the library's settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


# HotSpot interprets methods with more bytes of code than this, and never compiles them.
COMPILED_METHOD_BYTES = "8000"
METHOD_SETTING = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Within it, steps with very many expressions run as several short methods that the JVM compiles."""
    before = spark.conf.get(METHOD_SETTING)
    spark.conf.set(METHOD_SETTING, COMPILED_METHOD_BYTES)
    try:
        yield
    finally:
        spark.conf.set(METHOD_SETTING, before)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared folder for intermediate tables.

    On a cluster `spark.checkpoint.dir` must name storage that all executors
    share; a scratch folder is made only for a local master, where every task
    runs on this machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="cartograph-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Path of a new folder under the shared folder; nothing is created yet."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/cartograph/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Later steps then start from stored files: they neither repeat the work nor
    depend on executors that may be lost meanwhile.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
