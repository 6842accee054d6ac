"""Rank what a folder's columns tell about a label: those of its own table and of every table that refers to it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph.operators.features import aggregate_features
from cartograph.operators.profiling import CATEGORICAL_THRESHOLD, _quoted
from cartograph.operators.references import key_references
from cartograph.session import materialize
from cartograph.sources.tables import COLLECTION, read_tables


def side_tables(tables: Mapping[str, DataFrame], main: str, key: str) -> list[tuple[str, str]]:
    """(dataset, column) of each column that refers to the main table's key, found from the values."""
    found = key_references(tables).where((F.col("key_dataset") == main) & (F.col("key_column") == key))
    return sorted((r["ref_dataset"], r["ref_column"]) for r in found.select("ref_dataset", "ref_column").collect())


def explain_label(tables: Mapping[str, DataFrame], main: str, key: str, label: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """(source, feature, rows, strength): how much each column tells about a numeric label, from 0 to 1.

    Side tables are added up per key before they are joined, so no row of the
    main table is repeated. A number counts by its squared correlation with the
    label over the rows that have both, a categorical text by the share of the
    label's variance between its values, null being one. What is constant or
    missing tells nothing. `rows` counts the rows compared.
    """
    rows = tables[main].where(_quoted(label).isNotNull())
    numbers, texts = [], []  # (source, feature, column of the joined table)
    chosen = [_comparable(rows.schema[key]).alias("_key"), _quoted(label).cast("double").alias("_label")]
    for i, f in enumerate(rows.schema.fields):
        if f.name not in (key, label, *ignore) and isinstance(f.dataType, (T.NumericType, T.StringType)):
            (numbers if isinstance(f.dataType, T.NumericType) else texts).append((main, f.name, f"own{i}"))
            chosen.append(_quoted(f.name).alias(f"own{i}"))
    joined = rows.select(*chosen)
    for i, (dataset, column) in enumerate(side_tables(tables, main, key)):
        side = tables[dataset]
        measures = [f.name for f in side.schema.fields if isinstance(f.dataType, T.DoubleType)]
        added = aggregate_features(side.withColumn("_key", _comparable(side.schema[column])), "_key", measures)
        names = [c for c in added.columns if c != "_key"]
        numbers += [(f"{dataset}.{column}", name, f"side{i}_{j}") for j, name in enumerate(names)]
        joined = joined.join(added.toDF("_key", *[f"side{i}_{j}" for j in range(len(names))]), "_key", "left")
    joined = materialize(joined, "label-features")

    categorical = _categorical(tables[main], [name for _, name, _ in texts])
    return _of_numbers(joined, numbers).unionAll(_of_texts(joined, [t for t in texts if t[1] in categorical]))


def _comparable(field: T.StructField) -> Column:
    """Keys compare as references do: text lower-cased."""
    return F.lower(_quoted(field.name)) if isinstance(field.dataType, T.StringType) else _quoted(field.name).cast("bigint")


def _categorical(table: DataFrame, columns: list[str]) -> set[str]:
    """Columns with few distinct values for their rows, null being one."""
    if not columns:
        return set()
    distinct = [(F.count_distinct(_quoted(c)) + F.max(_quoted(c).isNull().cast("int"))).alias(f"c{i}") for i, c in enumerate(columns)]
    found = table.agg(F.count(F.lit(1)).alias("rows"), *distinct).first()
    return {c for i, c in enumerate(columns) if found["rows"] and found[f"c{i}"] / found["rows"] < CATEGORICAL_THRESHOLD}


def _of_numbers(joined: DataFrame, features: list[tuple[str, str, str]]) -> DataFrame:
    def strength(column: str) -> Column:
        x, y = F.col(column).cast("double"), F.when(F.col(column).isNotNull(), F.col("_label"))
        squared = F.try_divide(F.covar_pop(x, y) ** 2, F.var_pop(x) * F.var_pop(y))
        return F.coalesce(F.nanvl(squared, F.lit(0.0)), F.lit(0.0))

    each = [F.struct(F.lit(s).alias("source"), F.lit(f).alias("feature"), F.count(c).alias("rows"), strength(c).alias("strength")) for s, f, c in features]
    if not each:
        return joined.sparkSession.createDataFrame([], "source string, feature string, rows bigint, strength double")
    return joined.agg(F.array(*each).alias("found")).select(F.inline("found"))


def _of_texts(joined: DataFrame, features: list[tuple[str, str, str]]) -> DataFrame:
    if not features:
        return _of_numbers(joined, [])
    each = [F.struct(F.lit(s).alias("source"), F.lit(f).alias("feature"), F.col(c).alias("value")) for s, f, c in features]
    kind = "array<struct<source:string,feature:string,value:string>>"
    values = joined.select("_label", F.inline(F.array(*each).cast(kind)))
    groups = values.groupBy("source", "feature", "value").agg(F.count("_label").alias("n"), F.avg("_label").alias("mean"), F.var_pop("_label").alias("spread"))
    totals = groups.groupBy("source", "feature").agg(
        F.sum("n").alias("rows"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), F.sum(F.col("n") * F.col("spread")).alias("within")
    )
    between = groups.join(totals.select("source", "feature", F.col("mean").alias("all_mean")), ["source", "feature"])
    between = between.groupBy("source", "feature").agg(F.sum(F.col("n") * (F.col("mean") - F.col("all_mean")) ** 2).alias("between"))
    share = F.coalesce(F.try_divide("between", F.col("between") + F.col("within")), F.lit(0.0))
    return totals.join(between, ["source", "feature"]).select("source", "feature", "rows", share.alias("strength"))


def hourly_cost_of_machines(spark: SparkSession, root: str) -> DataFrame:
    """What tells most about the hourly cost of a machine."""
    tables = read_tables(spark, root, (*COLLECTION, "machines", "machine_readings", "repair_orders"))
    return explain_label(tables, "machines", "machine_id", "hourly_cost", ignore=("state",)).withColumnRenamed("rows", "machines")
