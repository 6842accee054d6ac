"""Keep the profile of a growing dataset up to date by reading only what is new.

A dataset grows by deliveries: a day's or a month's file. Each delivery is read
once and reduced to a small state per column: exact counts and sums, and a
sketch of its distinct values. States add up, so they are kept in a tree: a node
holds the sum of its two halves, and the profile of all deliveries is the sum of
a few nodes, however many there are. A delivery that comes again replaces its
leaf and the nodes above it; nothing else is read.

New nodes are written beside the old ones, and a new list of nodes is published
last. A run that fails leaves the earlier state and profile as they were.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph.functions import dates, geo
from cartograph.operators.profiling import ratio, type_name, with_cardinality, with_shares
from cartograph.sources.store import Store

# Sketches of 2^14 registers: a relative error of 0.8% in one standard deviation, 16 KB a column at most.
SKETCH_LOG_SIZE = 14

STATE_SCHEMA = (
    "column_name string, ordinal int, data_type string, row_count bigint, null_count bigint, date_rows bigint, "
    "location_rows bigint, number_count bigint, total double, squares double, smallest double, largest double, distinct binary"
)
NODE_SCHEMA = "level int, position bigint, state string, delivery string, profile string"
PROFILE_COLUMNS = [
    "column_name", "ordinal", "data_type", "semantic_type", "row_count", "null_count", "distinct_count",
    "distinct_ratio", "is_categorical", "mean", "deviation", "smallest", "largest",
]


def column_state(rows: DataFrame) -> DataFrame:
    """One row per column with counts, sums and a sketch of its values, from a single pass over `rows`."""
    names = [f"c{i}" for i in range(len(rows.columns))]
    fields = [T.StructField(n, f.dataType) for n, f in zip(names, rows.schema.fields, strict=True)]
    states = [_state(f, c, i).alias(f.name) for i, (f, c) in enumerate(zip(fields, rows.columns, strict=True))]
    together = rows.toDF(*names).agg(*states)
    return together.select(F.inline(F.array(*names))).select(*[f.split()[0] for f in STATE_SCHEMA.split(", ")])


def _state(field: T.StructField, column_name: str, ordinal: int) -> Column:
    value, kind = F.col(field.name), field.dataType
    nested = isinstance(kind, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))
    text = F.when(value.isNotNull(), F.to_json(F.struct(value))) if nested else value.cast("string")
    numeric = isinstance(kind, T.NumericType)
    number = value.cast("double") if numeric else F.lit(None).cast("double")
    number = F.when(~F.isnan(number), number)
    none = F.lit(0).cast("bigint")
    return F.struct(
        F.lit(column_name).alias("column_name"),
        F.lit(ordinal).alias("ordinal"),
        F.lit(type_name(kind)).alias("data_type"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        (none if nested else F.count_if(dates.is_date_cell(value, kind))).alias("date_rows"),
        (F.count_if(geo.is_location_text(text)) if isinstance(kind, T.StringType) else none).alias("location_rows"),
        F.count(number).alias("number_count"),
        F.sum(number).alias("total"),
        F.sum(number * number).alias("squares"),
        F.min(number).alias("smallest"),
        F.max(number).alias("largest"),
        F.hll_sketch_agg(text, F.lit(SKETCH_LOG_SIZE)).alias("distinct"),
    )


def add_states(states: DataFrame) -> DataFrame:
    """The state of several sets of rows together; position and type of a column are those of its latest delivery."""
    newest = F.struct("data_type", "ordinal")
    sums = [F.sum(c).alias(c) for c in ("row_count", "null_count", "date_rows", "location_rows", "number_count", "total", "squares")]
    added = states.groupBy("column_name").agg(
        F.max_by(newest, "order").alias("newest"), *sums, F.min("smallest").alias("smallest"), F.max("largest").alias("largest"),
        F.hll_union_agg("distinct").alias("distinct"),
    )
    return added.select("column_name", "newest.ordinal", "newest.data_type", *added.columns[2:])


def profile_of_state(state: DataFrame) -> DataFrame:
    """The profile that a state stands for. In rows delivered without a column, the column is null."""
    one_dataset = Window.partitionBy(F.lit(0))  # a row per column
    full = state.withColumn("all_rows", F.max("row_count").over(one_dataset)).withColumn("null_count", F.col("null_count") + F.col("all_rows") - F.col("row_count"))
    full = full.withColumn("row_count", F.col("all_rows"))
    different = F.hll_sketch_estimate("distinct") + (F.col("null_count") > 0).cast("bigint")
    full = full.withColumn("distinct_count", F.least(different, F.col("row_count")))
    mean = ratio(F.col("total"), F.col("number_count"))
    variance = ratio(F.col("squares"), F.col("number_count")) - mean * mean
    full = full.withColumn("mean", mean).withColumn("deviation", F.sqrt(F.greatest(variance, F.lit(0.0))))
    return with_cardinality(with_shares(full)).select(*PROFILE_COLUMNS)


class GrowingProfile:
    """The stored profile of one dataset, kept under `root` and updated delivery by delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)

    def add(self, delivery: str, rows: DataFrame) -> None:
        """Take in a delivery, or put another version in its place; `delivery` names it.

        Reads `rows` once, and about two small states per doubling of the number of deliveries.
        """
        nodes = self._nodes()
        taken = {node["delivery"]: at for (level, at), node in nodes.items() if level == 0}
        level, at = 0, taken.get(delivery, len(taken))
        nodes[0, at] = {"state": self._write(column_state(rows)), "delivery": delivery, "profile": None}
        while (level, at ^ 1) in nodes:
            halves = self._read([(level, at & ~1), (level, at | 1)], nodes)
            level, at = level + 1, at // 2
            nodes[level, at] = {"state": self._write(add_states(halves)), "delivery": None, "profile": None}
        nodes[0, taken.get(delivery, len(taken))]["profile"] = self._write(profile_of_state(self._total(nodes)))
        listed = [(level, at, n["state"], n["delivery"], n["profile"]) for (level, at), n in nodes.items()]
        self.store.save_edges(self.spark.createDataFrame(listed, NODE_SCHEMA).coalesce(1), "nodes")

    def profile(self) -> DataFrame:
        """The profile of all rows delivered so far."""
        return profile_of_state(self._total(self._nodes()))

    def history(self) -> DataFrame:
        """For each delivery, by name, the profile that was stored when it was last taken in."""
        stored = [(n["delivery"], n["profile"]) for n in self._nodes().values() if n["profile"]]
        parts = [self.spark.read.parquet(path).select(F.lit(name).alias("delivery"), *PROFILE_COLUMNS) for name, path in stored]
        return reduce(DataFrame.unionAll, parts) if parts else self.profile().select(F.lit("").alias("delivery"), "*")

    def _nodes(self) -> dict[tuple[int, int], dict]:
        """Nodes by level and position: two rows per delivery at most."""
        return {(r["level"], r["position"]): r.asDict() for r in self.store.load_edges("nodes", NODE_SCHEMA).collect()}

    def _total(self, nodes: dict[tuple[int, int], dict]) -> DataFrame:
        """The state of everything: the sum of the nodes that no other node contains."""
        return add_states(self._read([(level, at) for level, at in nodes if (level + 1, at // 2) not in nodes], nodes))

    def _read(self, wanted: list[tuple[int, int]], nodes: dict[tuple[int, int], dict]) -> DataFrame:
        parts = [self.spark.read.schema(STATE_SCHEMA).parquet(nodes[level, at]["state"]).withColumn("order", F.lit(at << level)) for level, at in wanted]
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], STATE_SCHEMA + ", order bigint")

    def _write(self, df: DataFrame) -> str:
        """Write a small result under a name of its own."""
        path = self.store.path("states", uuid.uuid4().hex)
        df.coalesce(1).write.parquet(path)
        return path
