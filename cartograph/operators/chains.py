"""Find every dataset that joins lead to from one, and the shortest chain to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.session import materialize

LINK_SHARE = 0.5
COLUMN = ["dataset", "column_name"]


def dataset_links(cells: DataFrame, threshold: float = LINK_SHARE) -> DataFrame:
    """(dataset, other), both ways, for datasets linked by a column with most of its values in a key of the other.

    `cells` holds (dataset, column_name, row_no, value). Values compare
    lower-cased, and empty text is null. A key has a value on every line of its
    dataset, and none twice.
    """
    filled = cells.select(*COLUMN, F.nullif(F.lower("value"), F.lit("")).alias("value"))
    values = filled.where("value IS NOT NULL").groupBy(*COLUMN, "value").agg(F.count(F.lit(1)).alias("n"))
    lines = cells.groupBy("dataset").agg(F.countDistinct("row_no").alias("lines"))
    sizes = values.groupBy(*COLUMN).agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("filled")).join(lines, "dataset")
    keys = sizes.where("size = filled AND filled = lines").select(*COLUMN)
    held = values.join(keys, COLUMN).select(F.col("dataset").alias("other"), F.col("column_name").alias("key_column"), "value")
    shared = values.join(held, "value").where("dataset != other").groupBy(*COLUMN, "other", "key_column").agg(F.count(F.lit(1)).alias("shared"))
    linked = shared.join(sizes, COLUMN).where(F.col("shared") > threshold * F.col("size")).select("dataset", "other")
    return linked.unionAll(linked.select(F.col("other").alias("dataset"), F.col("dataset").alias("other"))).distinct()


def reachable(links: DataFrame, start: str) -> DataFrame:
    """(dataset, hops, via) for every dataset that links lead to from `start`, itself included.

    hops is the fewest links, and via the dataset before it on such a chain, the
    first by name. Each turn follows the links of the datasets found last.
    """
    spark = links.sparkSession
    found = spark.createDataFrame([(start, 0, None)], "dataset string, hops int, via string")
    newest, hops = found, 0
    while True:
        hops += 1
        steps = links.join(newest.select("dataset"), "dataset").groupBy("other").agg(F.min("dataset").alias("via"))
        steps = steps.select(F.col("other").alias("dataset"), F.lit(hops).alias("hops"), "via")
        newest = materialize(steps.join(found.select("dataset"), "dataset", "left_anti"), "reached-datasets")
        if newest.isEmpty():
            return found
        found = found.unionAll(newest)
