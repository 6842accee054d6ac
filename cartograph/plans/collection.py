"""Collection-level jobs: profile every table, then discover and store relationships.

Profiling reads each raw table once for value counts (plus one aggregate pass
for correlations and one projection to write normalized copies). Relationship
discovery reads only what profiling stored: profiles and value counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.operators import profiling as P
from cartograph.operators import relationships as R
from cartograph.operators import sketches as S
from cartograph.session import compiled_methods
from cartograph.sources.store import Store


@dataclass
class ProfiledCollection:
    profile: DataFrame
    value_counts: DataFrame
    derived: list[P.Derived]
    tables: Mapping[str, DataFrame]


def profile(tables: Mapping[str, DataFrame], store: Store | None = None, **options) -> ProfiledCollection:
    """Profile a collection; with a store, the value counts replace those it holds of these datasets and are reused from there."""
    names = list(tables)
    if store:
        store.drop_datasets("value_counts", names)  # a dataset may have no rows any more
    cp = P.profile_tables(tables, persist=(lambda counts: store.keep_value_counts(counts, names)) if store else None, **options)
    return ProfiledCollection(cp.profile, cp.value_counts, cp.derived, tables)


def derived_by_dataset(derived: list[P.Derived]) -> dict[str, list[P.Derived]]:
    out: dict[str, list[P.Derived]] = {}
    for d in derived:
        out.setdefault(d.dataset, []).append(d)
    return out


def long_text_columns(pc: ProfiledCollection, columns: DataFrame) -> DataFrame | None:
    """Recover long texts hidden behind digests, for the (dataset, column_name) pairs given."""
    with_digest = (
        pc.value_counts.where(F.col("digest").isNotNull() & F.col("derived_from").isNull())
        .join(columns, ["dataset", "column_name"], "left_semi")
        .select("dataset", "column_name")
        .distinct()
        .collect()
    )
    return P.long_texts(pc.tables, [(r["dataset"], r["column_name"]) for r in with_digest])


def value_dictionary(pc: ProfiledCollection) -> DataFrame:
    eligible = pc.profile.where(F.col("is_categorical") | F.col("derived_from").isNotNull()).select("dataset", "column_name")
    return P.value_dictionary(pc.profile, pc.value_counts, long_text_columns(pc, eligible))


def lower_sets(counts: DataFrame) -> DataFrame:
    """Every column's lower-cased, non-null, non-empty values; one comes again where only the case differed."""
    return counts.select("dataset", "column_name", F.col("lower_value").alias("value")).where(F.col("value").isNotNull() & (F.col("value") != ""))


def lower_sizes(counts: DataFrame) -> DataFrame:
    """The `set_sizes` of `lower_sets`.

    The values of a column are all different, and stay so in lower case if none has a capital. Only
    the values of the other columns must be brought together to see which have become equal.
    """
    column = ["dataset", "column_name"]
    lower = F.col("lower_value")
    per_column = counts.where(lower.isNotNull() & (lower != "")).groupBy(*column).agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(lower != F.coalesce("value", "digest")).alias("has_capitals")
    )
    with_capitals = lower_sets(counts).join(F.broadcast(per_column.where("has_capitals")), column, "left_semi")
    return per_column.where("NOT has_capitals").select(*column, "n").unionByName(S.set_sizes(with_capitals))


def sketches(counts: DataFrame) -> DataFrame:
    """A sketch of every column's lower-cased values, from its value counts."""
    return S.build_sketches(lower_sets(counts), sizes=lower_sizes(counts))


def correlations(pc: ProfiledCollection) -> DataFrame:
    return R.correlation_matrix(pc.tables, R.correlation_columns(pc.profile, pc.tables))


def profile_and_store(spark: SparkSession, tables: Mapping[str, DataFrame], store: Store, **options) -> ProfiledCollection:
    """Profile the given datasets and store profiles, value counts, sketches, dictionaries, correlations and normalized copies.

    They replace what the store holds of these datasets; its other datasets stay as they are.
    """
    pc = profile(tables, store, **options)
    names = list(tables)
    store.save_profiles(pc.profile)
    for table in ("sketches", "value_dictionary"):
        store.drop_datasets(table, names)  # a dataset may have no rows in them any more
    pc = ProfiledCollection(store.load_profiles(names), store.load_value_counts(names), pc.derived, tables)
    store.save_partitioned("sketches", sketches(pc.value_counts))
    store.save_partitioned("value_dictionary", value_dictionary(pc))
    others = untouched_edges(store.load_edges("correlation_edges"), names)
    store.save_edges(others.unionByName(R.correlation_edges(correlations(pc))), "correlation_edges")
    write_normalized(tables, pc.derived, store)
    return pc


def untouched_edges(edges: DataFrame, datasets: list[str]) -> DataFrame:
    """Edges without an end in the given datasets."""
    return edges.where(~F.col("dataset1").isin(datasets) & ~F.col("dataset2").isin(datasets))


def write_normalized(tables: Mapping[str, DataFrame], derived: list[P.Derived], store: Store) -> dict[str, int | None]:
    """Write each dataset that gained a derived column with its new columns, replacing an earlier copy."""
    per = derived_by_dataset(derived)
    written: dict[str, int | None] = {}
    for name, df in tables.items():
        if name not in per:
            store.empty("normalized", name)
            written[name] = None
            continue
        path = store.path("normalized", name)
        with compiled_methods(df.sparkSession):  # parsing dates and places takes many expressions a row
            P.normalized_table(df, per[name]).write.mode("overwrite").parquet(path)
        written[name] = df.sparkSession.read.parquet(path).count()
    return written


def relationship_edges(profile_df: DataFrame, counts: DataFrame, threshold: float = R.OVERLAP_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Overlap scores and the edges above the threshold, from stored profiles and value counts."""
    sets = R.value_sets(profile_df, counts).persist()
    cands = R.join_candidates(profile_df, sets)
    overlap = R.column_overlap(cands, sets)
    return overlap, R.overlap_edges(overlap, threshold)


def infer_and_store(store: Store) -> DataFrame:
    """Score stored value sets and store join, date and location edges (with their counts)."""
    _, edges = relationship_edges(store.load_profiles(), store.load_value_counts())
    store.save_edges(edges, "overlap_edges")
    return store.load_edges("overlap_edges", schema=counted_schema())


def approximate_edges(store: Store) -> DataFrame:
    """Overlap edges scored with stored sketches instead of comparing the columns' values with each other.

    Each column's values are looked up in the other's sketch. Both counts are at
    least the true overlap, as sketches miss nothing, so the smaller one is the
    tighter estimate; its error stays within the false positives of the smaller set.
    """
    profile_df = store.load_profiles()
    sets = R.value_sets(profile_df, store.load_value_counts()).persist()
    cands = R.join_candidates(profile_df, sets)
    one, other = ({"dataset": f"dataset_{side}", "column_name": f"col_{side}", "n_values": f"size_{side}"} for side in "ab")
    pairs = cands.select(*one, "kind").withColumnsRenamed(one).join(cands.select(*other, "kind").withColumnsRenamed(other), "kind")
    pairs = pairs.where("dataset_a != dataset_b").select("dataset_a", "col_a", "dataset_b", "col_b", "kind", "size_a", "size_b")
    ends = ["dataset_a", "col_a", "dataset_b", "col_b"]
    found = S.probe(sets.select("dataset", "column_name", "value"), store.load_partitioned("sketches", S.SKETCH_SCHEMA), pairs.select(*ends)).join(pairs, ends)
    first = F.col("dataset_a") < F.col("dataset_b")
    sides = [F.when(first, F.col(a)).otherwise(F.col(b)).alias(name) for a, b, name in (("dataset_a", "dataset_b", "dataset1"), ("col_a", "col_b", "col1"), ("dataset_b", "dataset_a", "dataset2"), ("col_b", "col_a", "col2"))]
    smaller = F.least("size_a", "size_b")
    score = F.when(smaller > 0, F.least(F.lit(1.0), F.col("found") / smaller)).otherwise(0.0)
    scored = found.select(*sides, "kind", score.alias("score")).groupBy("dataset1", "col1", "dataset2", "col2", "kind").agg(F.min("score").alias("score"))
    return R.overlap_edges(scored, with_counts=False)


def counted_schema():
    from pyspark.sql import types as T

    return T.StructType(R.EDGE_SCHEMA.fields + [T.StructField(c, T.LongType()) for c in R.COUNT_COLUMNS])


def build_graph(store: Store) -> DataFrame:
    """Bag union of stored correlation edges and overlap edges, stored as the relationship table."""
    corr = store.load_edges("correlation_edges")
    overlap = store.load_edges("overlap_edges", schema=counted_schema()).select(*R.EDGE_COLUMNS)
    store.save_edges(corr.unionByName(overlap), "edges")
    return store.load_edges("edges")


def discover(spark: SparkSession, tables: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Profile, infer and merge: the stored relationship table of a collection."""
    profile_and_store(spark, tables, store)
    infer_and_store(store)
    return build_graph(store)
