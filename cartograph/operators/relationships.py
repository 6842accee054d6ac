"""Relationship discovery: correlated columns within a table, shared values between tables.

Overlap scoring is one distributed equi-join of de-duplicated value sets on
(kind, value). Each join key holds at most one row per candidate column, so the
pairs it emits are bounded by the number of candidate columns, never by rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph.operators.correlations import wide_correlations
from cartograph.operators.profiling import CATEGORICAL_THRESHOLD, DATE_SUFFIX, _quoted

CORRELATION_THRESHOLD = 0.9
OVERLAP_THRESHOLD = 0.5
NULL_FILL = 0.0

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("dataset1", T.StringType()),
        T.StructField("col1", T.StringType()),
        T.StructField("dataset2", T.StringType()),
        T.StructField("col2", T.StringType()),
        T.StructField("relationship", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("significant", T.BooleanType()),
        T.StructField("significance_level", T.DoubleType()),
    ]
)
EDGE_COLUMNS = [f.name for f in EDGE_SCHEMA.fields]
COUNT_COLUMNS = ["shared", "size1", "size2"]


def candidate_kind() -> Column:
    """Kind of a candidate column from its profile row, or null when it is not a candidate."""
    name = F.col("column_name")
    derived = F.col("derived_from").isNotNull()
    cell_kind = F.regexp_extract(name, r"__(s2cell\d+)$", 1)
    return (
        F.when(derived & name.endswith(DATE_SUFFIX), F.lit("date"))
        .when(derived & (cell_kind != ""), cell_kind)
        .when(
            ~derived & (F.col("data_type") == "string") & (F.col("semantic_type") == "none") & F.col("is_categorical"),
            F.lit("none"),
        )
    )


def value_sets(profile: DataFrame, counts: DataFrame) -> DataFrame:
    """(dataset, column_name, kind, value) for every candidate: lower-cased, non-empty, distinct."""
    cands = profile.select("dataset", "column_name", candidate_kind().alias("kind")).where(F.col("kind").isNotNull())
    vals = counts.select("dataset", "column_name", F.col("lower_value").alias("value")).where(
        F.col("value").isNotNull() & (F.col("value") != "")
    )
    # The candidate list has one row per column, so broadcasting it is bounded by the schema.
    return vals.join(F.broadcast(cands), ["dataset", "column_name"]).distinct()


def join_candidates(profile: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidates with the size of their value set (0 when it is empty)."""
    cands = profile.select("dataset", "column_name", candidate_kind().alias("kind")).where(F.col("kind").isNotNull())
    sizes = sets.groupBy("dataset", "column_name").agg(F.count(F.lit(1)).alias("n_values"))
    return cands.join(sizes, ["dataset", "column_name"], "left").select(
        "dataset", "column_name", "kind", F.coalesce("n_values", F.lit(0).cast("bigint")).alias("n_values")
    )


def candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Same-kind candidate pairs of different datasets (dataset1 < dataset2) with both set sizes.

    An equi-join of the candidate list (one row per column) on kind.
    """
    a = candidates.select(
        F.col("dataset").alias("dataset1"), F.col("column_name").alias("col1"), "kind", F.col("n_values").alias("size1")
    )
    b = candidates.select(
        F.col("dataset").alias("dataset2"), F.col("column_name").alias("col2"), "kind", F.col("n_values").alias("size2")
    )
    return a.join(b, "kind").where(F.col("dataset1") < F.col("dataset2"))


def column_overlap(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Overlap coefficient for every same-kind candidate pair of different datasets, dataset1 < dataset2."""
    pairs = candidate_pairs(candidates)
    left = sets.select(F.col("dataset").alias("dataset1"), F.col("column_name").alias("col1"), "kind", "value")
    right = sets.select(F.col("dataset").alias("dataset2"), F.col("column_name").alias("col2"), "kind", "value")
    shared = (
        left.join(right, ["kind", "value"])
        .where(F.col("dataset1") < F.col("dataset2"))
        .groupBy("dataset1", "col1", "dataset2", "col2")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    out = pairs.join(shared, ["dataset1", "col1", "dataset2", "col2"], "left").withColumn(
        "shared", F.coalesce("shared", F.lit(0).cast("bigint"))
    )
    smaller = F.least("size1", "size2")
    score = F.when(smaller > 0, F.col("shared").cast("double") / smaller.cast("double")).otherwise(F.lit(0.0))
    return out.select("dataset1", "col1", "dataset2", "col2", "kind", "shared", "size1", "size2", score.alias("score"))


def relationship_of(kind: Column) -> Column:
    return F.when(kind == "none", "join").when(kind == "date", "date").otherwise("location")


def overlap_edges(overlap: DataFrame, threshold: float = OVERLAP_THRESHOLD, kinds: list[str] | None = None, with_counts: bool = True) -> DataFrame:
    """Edges for pairs scoring above the threshold, optionally limited to some kinds."""
    kept = overlap.where(F.col("score") > threshold)
    if kinds is not None:
        kept = kept.where(F.col("kind").isin(kinds))
    cols = [
        "dataset1", "col1", "dataset2", "col2",
        relationship_of(F.col("kind")).alias("relationship"),
        F.col("score").alias("value"),
        F.lit(True).alias("significant"),
        F.lit(float(threshold)).alias("significance_level"),
    ]
    if with_counts:
        cols += COUNT_COLUMNS
    return kept.select(*cols)


# Beyond so many columns, naming every pair in one aggregate is too much for a query.
WIDE_COLUMNS = 60


def correlation_columns(profile: DataFrame, tables: Mapping[str, DataFrame], categorical_threshold: float = CATEGORICAL_THRESHOLD) -> dict[str, list[str]]:
    """Per dataset, its original numeric columns that are not categorical, in table order."""
    non_categorical = {
        (r["dataset"], r["column_name"])
        for r in profile.where(F.col("derived_from").isNull())
        .where(F.coalesce(F.col("distinct_ratio") >= categorical_threshold, F.lit(False)))
        .select("dataset", "column_name")
        .collect()
    }
    out = {}
    for name, df in tables.items():
        out[name] = [
            f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and (name, f.name) in non_categorical
        ]
    return out


def correlation_matrix(tables: Mapping[str, DataFrame], columns: Mapping[str, list[str]], na_value: float = NULL_FILL) -> DataFrame:
    """Pearson's r for each unordered pair of the given columns, one aggregate pass per table.

    Nulls are replaced by `na_value` first. r is null for a constant column or
    fewer than two rows, with no error under ANSI mode.
    """
    parts = []
    for name, df in tables.items():
        cols = list(columns.get(name, []))
        if len(cols) < 2:
            continue
        filled = df.select(*[F.coalesce(_quoted(c).cast("double"), F.lit(na_value)).alias(f"x{i}") for i, c in enumerate(cols)])
        if len(cols) > WIDE_COLUMNS:
            names = F.array(*[F.lit(c) for c in cols])
            found = wide_correlations(filled).select(F.lit(name).alias("dataset"), names[F.col("i")].alias("col1"), names[F.col("j")].alias("col2"), "r")
            parts.append(found)
            continue
        aggs = [F.var_samp(f"x{i}").alias(f"v{i}") for i in range(len(cols))]
        pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
        aggs += [F.covar_samp(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i, j in pairs]
        one = filled.agg(*aggs)
        r = [
            F.struct(
                F.lit(cols[i]).alias("col1"),
                F.lit(cols[j]).alias("col2"),
                F.try_divide(F.col(f"c{i}_{j}"), F.sqrt(F.col(f"v{i}") * F.col(f"v{j}"))).alias("r"),
            )
            for i, j in pairs
        ]
        parts.append(one.select(F.inline(F.array(*r))).select(F.lit(name).alias("dataset"), "col1", "col2", "r"))
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "dataset string, col1 string, col2 string, r double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # NaN can appear when a variance is zero but not exactly; treat it like a missing r.
    return out.withColumn("r", F.when(~F.isnan("r"), F.col("r")))


def correlation_edges(matrix: DataFrame, threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """Strongly correlated pairs (abs(r) > threshold) as edges within their dataset."""
    return matrix.where(F.col("r").isNotNull() & (F.abs("r") > threshold)).select(
        F.col("dataset").alias("dataset1"),
        "col1",
        F.col("dataset").alias("dataset2"),
        "col2",
        F.lit("correlation").alias("relationship"),
        F.col("r").alias("value"),
        F.lit(True).alias("significant"),
        F.lit(float(threshold)).alias("significance_level"),
    )


def empty_edges(spark, with_counts: bool = False) -> DataFrame:
    schema = EDGE_SCHEMA
    if with_counts:
        schema = T.StructType(EDGE_SCHEMA.fields + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS])
    return spark.createDataFrame([], schema)
