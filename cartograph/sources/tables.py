"""Load named tables of a collection folder."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Tables of a table-discovery collection: flat exports to profile and relate.
COLLECTION = ("members", "web_sessions", "permits", "inspections", "destinations")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = COLLECTION) -> dict[str, DataFrame]:
    """Read several tables of a folder as a collection keyed by table name."""
    return {name: read_table(spark, root, name) for name in names}
