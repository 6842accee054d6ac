"""Where profiles, value sets, sketches, edges and normalized copies are kept.

Everything is Parquet or JSON lines under one root folder on shared storage.
Profiles and value sets are partitioned by dataset and written with dynamic
partition overwrite, so saving one dataset again replaces only its partition.
Edges are written to a fresh folder and published by a small pointer file, so
a reader never sees a half-written set and a failed run leaves the old edges.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph.operators.profiling import PROFILE_SCHEMA
from cartograph.operators.relationships import EDGE_SCHEMA

# Characters that Spark writes as %XX in the folder name of a partition.
PARTITION_ESCAPES = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""

VALUE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("derived_from", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("lower_value", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


class Store:
    """A folder holding the stored results of profiling and relationship discovery."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    # Tables partitioned by dataset: profiles, value counts, value dictionary, sketches.
    def save_partitioned(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        """Write partitioned by dataset; datasets present in df replace their stored partition, or add to it with mode "append"."""
        (
            df.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dataset")
            .parquet(self.path(name))
        )

    def load_partitioned(self, name: str, schema: T.StructType | str, datasets: str | list[str] | None = None) -> DataFrame:
        """The stored rows, of some datasets only if asked; no rows if nothing is stored."""
        empty = self.spark.createDataFrame([], schema)
        if not exists(self.spark, self.path(name)):
            return empty
        df = self.spark.read.schema(empty.schema).parquet(self.path(name))
        if datasets is not None:
            df = df.where(df["dataset"].isin(datasets))
        return df.select(*empty.columns)

    def drop_datasets(self, name: str, datasets: list[str]) -> None:
        """Overwrite the stored partitions of the given datasets with nothing; the others aren't touched."""
        for dataset in datasets:
            folder = re.sub(PARTITION_ESCAPES, lambda c: f"%{ord(c[0]):02X}", dataset)
            self.empty(name, f"dataset={folder}")

    def empty(self, *parts: str) -> None:
        """Leave a stored table, if there is one, without rows."""
        if exists(self.spark, self.path(*parts)):
            self.spark.createDataFrame([], "nothing boolean").write.mode("overwrite").parquet(self.path(*parts))

    def save_profiles(self, profile: DataFrame) -> None:
        self.save_partitioned("profiles", profile)

    def load_profiles(self, datasets: str | list[str] | None = None) -> DataFrame:
        return self.load_partitioned("profiles", PROFILE_SCHEMA, datasets)

    def keep_value_counts(self, counts: DataFrame, datasets: list[str]) -> DataFrame:
        """Store the value counts of original columns, or add those of derived ones, and read them back with all their columns."""
        derived = "data_type" not in counts.columns
        # Most values are lower-case already; theirs aren't written twice.
        lower = F.when(~F.col("lower_value").eqNullSafe(F.col("value")), F.col("lower_value"))
        self.save_partitioned("value_counts", counts.withColumn("lower_value", lower), "append" if derived else "overwrite")
        stored = _with_lower_values(self.load_partitioned("value_counts", counts.schema, datasets))
        return stored.where(stored["derived_from"].isNotNull() if derived else stored["derived_from"].isNull())

    def load_value_counts(self, datasets: str | list[str] | None = None) -> DataFrame:
        return _with_lower_values(self.load_partitioned("value_counts", VALUE_COUNT_SCHEMA, datasets))

    # Edges: versioned folders behind a pointer, so replacing them is atomic for readers.
    def save_edges(self, edges: DataFrame, name: str = "edges") -> str:
        version = self.write_version(edges, name)
        self.publish(name, version)
        return version

    def write_version(self, df: DataFrame, name: str) -> str:
        """Write a new version that readers don't see before it is published."""
        version = self.path(f"{name}.v-{uuid.uuid4().hex[:12]}")
        df.write.mode("overwrite").json(version)
        return version

    def publish(self, name: str, version: str) -> None:
        _write_pointer(self.spark, self.path(f"{name}.current"), version)

    def load_edges(self, name: str = "edges", schema: T.StructType | str = EDGE_SCHEMA) -> DataFrame:
        version = _read_pointer(self.spark, self.path(f"{name}.current"))
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(version)


def _with_lower_values(counts: DataFrame) -> DataFrame:
    return counts.withColumn("lower_value", F.coalesce("lower_value", "value"))


def jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def _pointers(spark: SparkSession, path: str) -> list[str]:
    """Paths of the numbered pointer files, oldest first."""
    fs, hpath = jvm_fs(spark, path + "-*")
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def _write_pointer(spark: SparkSession, path: str, target: str) -> None:
    """Publish `target` (last step of a save): rename a finished file to the next number.

    Older pointers stay, so a reader or a failure in between still finds one.
    """
    found = _pointers(spark, path)
    number = int(found[-1].rsplit("-", 1)[1]) + 1 if found else 0
    fs, tmp = jvm_fs(spark, f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    out.write(bytearray(target.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm_fs(spark, f"{path}-{number:012d}")[1]):
        raise OSError(f"another run published {path} at the same time")


def _read_pointer(spark: SparkSession, path: str) -> str | None:
    found = _pointers(spark, path)
    if not found:
        return None
    fs, hpath = jvm_fs(spark, found[-1])
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line
