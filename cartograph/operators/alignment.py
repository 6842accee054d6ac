"""Bring datasets together that write dates and coordinates differently: count their rows per day and place."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions import dates, geo
from cartograph.operators.profiling import _quoted


def count_by_day_and_place(events: Mapping[str, tuple[DataFrame, str, str]], level: int = geo.DEFAULT_LEVEL) -> DataFrame:
    """(day, cell, one row count per dataset); `events` maps a name to (table, date column, place column).

    Repeated rows count each time. Rows without a readable day or place are left
    out. A dataset without rows on a day in a cell counts 0 there.
    """
    parts = []
    for name, (df, date_column, place_column) in events.items():
        day = dates.day_of(_quoted(date_column), df.schema[date_column].dataType)
        read = df.select(day.alias("day"), _quoted(place_column).cast("string").alias("place"))
        # A filter on the cell itself would make Spark repeat the long cell expression in it.
        valid = read.where(F.col("day").isNotNull() & geo.parse_point(F.col("place")).isNotNull())
        counts = [F.lit(int(name == other)).alias(other) for other in events]
        parts.append(geo.with_location_cell(valid, "place", "cell", level).select("day", "cell", *counts))
    return reduce(DataFrame.unionByName, parts).groupBy("day", "cell").agg(*[F.sum(_quoted(name)).alias(name) for name in events])
