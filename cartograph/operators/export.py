"""Render query results as JSON lines: a header of column names, then one array of cells per row."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def export_json_lines(df: DataFrame, order_by: list[str]) -> DataFrame:
    """(line_no, json): line 0 is the column names, line n the n-th row's cells as text (null stays null).

    Rows are numbered after a distributed sort: `zipWithIndex` counts each sorted
    partition and offsets the next, so no single task sees the whole result.
    """
    spark = df.sparkSession
    cells = F.to_json(F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns]))
    rendered = df.orderBy(*order_by).select(cells.alias("json"))
    indexed = rendered.rdd.zipWithIndex().map(lambda pair: (pair[1] + 1, pair[0][0]))
    schema = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("json", T.StringType())])
    body = spark.createDataFrame(indexed, schema)
    header = spark.createDataFrame([(0, json.dumps(df.columns, ensure_ascii=False))], schema)
    return header.unionByName(body)
