"""Feature preparation driven by column profiles: roles, side-table aggregates, encodings, splits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartograph.functions import dates
from cartograph.operators.profiling import CATEGORICAL_THRESHOLD, _quoted, ratio

TEST_SHARE = 0.3
SPLIT_SEED = 17
SPLIT_BUCKETS = 10_000


def column_roles(stats: DataFrame, ids: Mapping[str, str], label: str, categorical_threshold: float = CATEGORICAL_THRESHOLD) -> DataFrame:
    """Role of each profiled column: id, label, date, key (text or categorical) or measure; first match wins."""
    id_match = F.lit(False)
    for dataset, column in ids.items():
        id_match = id_match | ((F.col("dataset") == dataset) & (F.col("column_name") == column))
    categorical = F.coalesce(ratio(F.col("distinct_count"), F.col("row_count")) < categorical_threshold, F.lit(False))
    role = (
        F.when(id_match, "id")
        .when(F.col("column_name") == label, "label")
        .when(F.col("semantic_type") == "date", "date")
        .when((F.col("data_type") == "string") | categorical, "key")
        .otherwise("measure")
    )
    return stats.select("dataset", "column_name", role.alias("role"))


def aggregate_features(side: DataFrame, key: str, measures: Iterable[str]) -> DataFrame:
    """One row per non-null key: row count, then avg, sum, min and max of each measure.

    Map-side partial aggregation keeps a heavy key (one account with a large share of
    rows) from moving more than one partial row per partition.
    """
    return aggregate_by_category(side, key, [], measures)


def _measure_aggregates(measures: Iterable[str]) -> list[Column]:
    each = [(m, _quoted(m).cast("double")) for m in measures]
    return [f(c).alias(f"{name}_{m}") for m, c in each for name, f in (("avg", F.avg), ("sum", F.sum), ("min", F.min), ("max", F.max))]


def join_features(main: DataFrame, main_id: str, side: DataFrame, side_id: str, prefix: str) -> DataFrame:
    """Left-join one-row-per-id side aggregates to the main table; every main row stays exactly once."""
    renamed = side.select(
        _quoted(side_id).alias("__side_id"), *[_quoted(c).alias(prefix + c) for c in side.columns if c != side_id]
    )
    joined = main.join(renamed, main[main_id] == renamed["__side_id"], "left").drop("__side_id")
    return joined


def mode_value(df: DataFrame, column: str) -> Column:
    return F.mode(_quoted(column), True)


def impute(df: DataFrame, numeric: Iterable[str], text: Iterable[str]) -> DataFrame:
    """Replace nulls: numbers by the column mean, text by the most frequent value (ties to the smallest)."""
    numeric, text = list(numeric), list(text)
    aggs = [F.avg(_quoted(c)).alias(f"n{i}") for i, c in enumerate(numeric)] + [mode_value(df, c).alias(f"t{i}") for i, c in enumerate(text)]
    if not aggs:
        return df
    fill = df.agg(*aggs).collect()[0]
    out = df
    for i, c in enumerate(numeric):
        out = out.withColumn(c, F.coalesce(_quoted(c), F.lit(fill[f"n{i}"])))
    for i, c in enumerate(text):
        out = out.withColumn(c, F.coalesce(_quoted(c), F.lit(fill[f"t{i}"])))
    return out


def index_strings(df: DataFrame, columns: list[str], handle_invalid: str = "skip"):
    """Fit a frequency-ordered string indexer (ties by text); returns (model, indexed frame)."""
    indexer = StringIndexer(
        inputCols=columns, outputCols=[f"{c}_index" for c in columns], handleInvalid=handle_invalid, stringOrderType="frequencyDesc"
    )
    model = indexer.fit(df)
    return model, model.transform(df)


def _flag(index: Column, slot: Column) -> Column:
    return (index == slot).cast("double")


def one_hot(df: DataFrame, index_columns: list[str], sizes: list[int]) -> DataFrame:
    """One array of 0.0 and 1.0 per index column with the last of its categories dropped; a single category leaves none."""
    for c, size in zip(index_columns, sizes, strict=True):
        slots, index = F.sequence(F.lit(0), F.lit(size - 2)) if size > 1 else F.array().cast("array<int>"), _quoted(c)
        df = df.withColumn(f"{c}_onehot", F.transform(slots, partial(_flag, index)))
    return df


def top_values(df: DataFrame, column: str, limit: int) -> list[str]:
    """The `limit` most frequent non-null values, ties by text; a bounded list for the driver."""
    rows = (
        df.where(_quoted(column).isNotNull()).groupBy(_quoted(column).alias("v")).count()
        .orderBy(F.desc("count"), F.asc("v")).limit(limit).collect()
    )
    return [r["v"] for r in rows]


def binarize(df: DataFrame, id_column: str, column: str, limit: int = 20) -> DataFrame:
    """One 0/1 flag per member and per frequent value (at most `limit` values)."""
    values = top_values(df, column, limit)
    chosen = F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")
    return df.select(_quoted(id_column).alias(id_column), _quoted(column).alias("__v"), F.explode(chosen).alias("value")).select(
        id_column, "value", F.coalesce((F.col("__v") == F.col("value")).cast("int"), F.lit(0)).alias("flag")
    )


def calendar_features(df: DataFrame, id_column: str, column: str) -> DataFrame:
    """Day and calendar parts of a text date column (null when the text is not a day)."""
    day = dates.parse_day(_quoted(column).cast("string"))
    base = df.select(_quoted(id_column).alias(id_column), day.alias("day"))
    return base.select(
        id_column, "day",
        F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"),
        ((F.dayofweek("day") + 5) % 7 + 1).alias("day_of_week"),
        F.weekofyear("day").alias("week_of_year"),
    )


def standardize(df: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """z = (x - mean) / sample standard deviation over non-null values; zero deviation gives 0.0."""
    stats = df.agg(*[F.avg(_quoted(c)).alias(f"m{i}") for i, c in enumerate(columns)], *[F.stddev_samp(_quoted(c)).alias(f"s{i}") for i, c in enumerate(columns)]).collect()[0]
    cols = [_quoted(id_column).alias(id_column)]
    for i, c in enumerate(columns):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        x = _quoted(c).cast("double")
        z = F.lit(0.0) if not s else (x - F.lit(m)) / F.lit(s)
        cols.append(F.when(x.isNotNull(), z).alias(f"{c}_scaled"))
    return df.select(*cols)


def split_column(id_col: Column, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """'test' for about `test_share` of ids, decided by a seeded hash of the id alone."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), id_col.cast("string")), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < int(test_share * SPLIT_BUCKETS), "test").otherwise("train")


def slot_cardinality(df: DataFrame, array_column: str, categorical_limit: int = 20) -> DataFrame:
    """Distinct values per vector slot; a slot with few values is marked categorical."""
    slots = df.select(F.posexplode(array_column).alias("slot", "value"))
    counts = slots.groupBy("slot").agg(F.count_distinct("value").alias("n_values"))
    return counts.select(F.col("slot").cast("int").alias("slot"), "n_values", (F.col("n_values") <= categorical_limit).alias("is_categorical"))


def aggregate_by_category(side: DataFrame, key: str, categories: Iterable[str], measures: Iterable[str]) -> DataFrame:
    """The finer grain: one row per non-null key and combination of categories, with the figures of `aggregate_features`.

    A null category is a group of its own. Figures add up to those per key.
    """
    groups = [_quoted(c).alias(c) for c in (key, *categories)]
    return side.where(_quoted(key).isNotNull()).groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"), *_measure_aggregates(measures))


def hashed_categories(side: DataFrame, key: str, categories: Iterable[str], slots: int = 256) -> DataFrame:
    """One row per non-null key with a vector that counts its categories, each hashed to one of `slots` places.

    Main rows stay single when this is joined to them, and the vector's size
    doesn't depend on how many categories there are.
    """
    names = [F.array(F.lit(c), F.coalesce(_quoted(c).cast("string"), F.lit("\u0000"))) for c in categories]
    each = side.where(_quoted(key).isNotNull()).select(_quoted(key).alias(key), F.explode(F.array(*names)).alias("_category"))
    counts = each.groupBy(key, F.pmod(F.xxhash64("_category"), F.lit(slots)).cast("int").alias("_slot")).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    by_slot = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("_slot", "_n"))).alias("_by_slot"))
    values = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda i: F.coalesce(F.try_element_at("_by_slot", i), F.lit(0.0)))
    return by_slot.select(key, array_to_vector(values).alias("categories"))
