"""Column profiling: one distributed scan per table, everything else from its value counts.

The heavy step is `value_counts`: every cell is cast to text, the table is
unpivoted with `Expand`, and a partial-then-final hash aggregate counts each
(column, value). Texts longer than `LONG_TEXT` characters are reduced to a
digest before the shuffle, so a column of long descriptions moves 32 bytes per
distinct value instead of the text. Date and location tests, distinct counts,
null counts, derived columns, value dictionaries and sketches are all computed
from these counts, so the raw table is read once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph.functions import dates, geo

LONG_TEXT = 64
DATE_THRESHOLD = 0.9
LOCATION_THRESHOLD = 0.9
CATEGORICAL_THRESHOLD = 0.1
DATE_SUFFIX = "__date"


def cell_suffix(level: int = geo.DEFAULT_LEVEL) -> str:
    return f"__s2cell{level}"


# Marker that starts the stand-in of a long text; no ordinary short text begins with it.
DIGEST_MARK = "\u0001md5:"

SCHEMA_FRAME = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


def type_name(data_type: T.DataType) -> str:
    """Spark's SQL name of a storage type: string, int, bigint, double, timestamp, date, ..."""
    return data_type.simpleString()


def schema_frame(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of every table: (dataset, column_name, ordinal, data_type).

    Built from the schemas on the driver, so its size is bounded by the number of columns.
    """
    rows = [
        (name, f.name, i, type_name(f.dataType))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, SCHEMA_FRAME)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _profilable(data_type: T.DataType) -> bool:
    return not isinstance(data_type, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))


def value_counts(df: DataFrame, dataset: str) -> DataFrame:
    """Count every distinct value of every column of one table.

    Output: dataset, ordinal, value (text; null for SQL null and for long texts),
    digest (stand-in of a long text, else null), lower_key (lower-cased long text
    digest, else null), loc_text and date_text (first coordinate match and leading date part of a long text), n.
    Nested and binary columns are counted by a digest of their JSON text.
    """
    fields = df.schema.fields
    if not fields:
        return _empty_value_counts(df.sparkSession)
    cells = []
    for i, f in enumerate(fields):
        c = _quoted(f.name)
        if _profilable(f.dataType):
            text = c.cast("string")
        else:
            text = F.when(c.isNotNull(), F.to_json(F.struct(c.alias("v")))) if not isinstance(f.dataType, T.BinaryType) else F.base64(c)
        cells.append(text.alias(str(i)))
    long_form = df.select(*cells).unpivot(
        ids=[], values=[str(i) for i in range(len(fields))], variableColumnName="slot", valueColumnName="v"
    )
    v = F.col("v")
    is_long = F.length(v) > LONG_TEXT
    keyed = long_form.select(
        F.col("slot").cast("int").alias("ordinal"),
        F.when(~is_long, v).alias("value"),
        F.when(is_long, F.concat(F.lit(DIGEST_MARK), F.md5(v))).alias("digest"),
        F.when(is_long, F.concat(F.lit(DIGEST_MARK), F.md5(F.lower(v)))).alias("lower_key"),
        F.when(is_long, geo.location_match(v)).alias("loc_text"),
        F.when(is_long, dates.short_date_part(v)).alias("date_text"),
    )
    # lower_key, loc_text and date_text are functions of the value, so grouping by them adds no groups
    # and keeps the aggregate a hash aggregate (string buffers would force a sort).
    return keyed.groupBy("ordinal", "value", "digest", "lower_key", "loc_text", "date_text").agg(
        F.count(F.lit(1)).alias("n"),
    ).select(F.lit(dataset).alias("dataset"), "ordinal", "value", "digest", "lower_key", "loc_text", "date_text", "n")


def _empty_value_counts(spark: SparkSession) -> DataFrame:
    schema = "dataset string, ordinal int, value string, digest string, lower_key string, loc_text string, date_text string, n bigint"
    return spark.createDataFrame([], schema)


def collection_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Value counts of every table of a collection, joined with their column names and types."""
    spark = next(iter(tables.values())).sparkSession
    parts = [value_counts(df, name) for name, df in tables.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.join(F.broadcast(schema_frame(spark, tables)), ["dataset", "ordinal"])


def is_null_value(counts: DataFrame) -> Column:
    return counts["value"].isNull() & counts["digest"].isNull()


def _date_rows_expr(patterns: tuple[str, ...]) -> Column:
    temporal = F.col("data_type").isin("date", "timestamp", "timestamp_ntz")
    text_date = dates.is_date_text(F.col("value"), patterns)
    is_date = F.when(temporal, F.col("value").isNotNull()).otherwise(text_date)
    return F.sum(F.when(is_date, F.col("n")).otherwise(F.lit(0)))


def _location_rows_expr() -> Column:
    text = F.coalesce(F.col("value"), F.col("loc_text"))
    return F.sum(F.when(geo.is_location_text(text), F.col("n")).otherwise(F.lit(0)))


def column_stats(
    tables: Mapping[str, DataFrame],
    counts: DataFrame | None = None,
    patterns: tuple[str, ...] = dates.DATE_PATTERNS,
) -> DataFrame:
    """Per-column statistics of the original columns, from one scan per table.

    dataset, column_name, ordinal, data_type, row_count, null_count, distinct_count,
    date_rows, location_rows. Columns of empty tables get zero counts.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = collection_value_counts(tables) if counts is None else counts
    per_column = counts.groupBy("dataset", "ordinal").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(is_null_value(counts), F.col("n")).otherwise(F.lit(0))).alias("null_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        _date_rows_expr(patterns).alias("date_rows"),
        _location_rows_expr().alias("location_rows"),
    )
    # Every column of a table has the same row count; spread it to columns of empty tables as 0.
    out = schema_frame(spark, tables).join(per_column, ["dataset", "ordinal"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "dataset",
        "column_name",
        "ordinal",
        "data_type",
        F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce("null_count", zero).alias("null_count"),
        F.coalesce("distinct_count", zero).alias("distinct_count"),
        F.coalesce("date_rows", zero).alias("date_rows"),
        F.coalesce("location_rows", zero).alias("location_rows"),
    )


def ratio(numerator: Column, rows: Column) -> Column:
    """numerator / rows as a double, null when there are no rows."""
    return F.when(rows > 0, numerator.cast("double") / rows.cast("double"))


def with_shares(stats: DataFrame, date_threshold: float = DATE_THRESHOLD, location_threshold: float = LOCATION_THRESHOLD) -> DataFrame:
    date_share = ratio(F.col("date_rows"), F.col("row_count"))
    location_share = ratio(F.col("location_rows"), F.col("row_count"))
    return stats.withColumn("date_share", date_share).withColumn("location_share", location_share).withColumn(
        "is_date", F.coalesce(F.col("date_share") >= date_threshold, F.lit(False))
    ).withColumn("is_location", F.coalesce(F.col("location_share") >= location_threshold, F.lit(False))).withColumn(
        "semantic_type",
        F.when(F.col("is_date"), "date").when(F.col("is_location"), "location").otherwise("none"),
    )


def with_cardinality(stats: DataFrame, categorical_threshold: float = CATEGORICAL_THRESHOLD) -> DataFrame:
    distinct_ratio = ratio(F.col("distinct_count"), F.col("row_count"))
    return stats.withColumn("distinct_ratio", distinct_ratio).withColumn(
        "is_categorical", F.coalesce(F.col("distinct_ratio") < categorical_threshold, F.lit(False))
    )


@dataclass
class Derived:
    """A normalized twin of a source column."""

    dataset: str
    column_name: str
    source: str
    kind: str  # "date" or "s2cell<level>"
    source_type: str


@dataclass
class CollectionProfile:
    """Everything one profiling pass produces, all as DataFrames."""

    profile: DataFrame
    value_counts: DataFrame  # original and derived columns, with column_name, kind
    derived: list[Derived] = field(default_factory=list)


def derived_columns(shares: DataFrame, level: int = geo.DEFAULT_LEVEL) -> list[Derived]:
    """Decide the derived columns from per-column shares (one small row per column)."""
    rows = shares.where("is_date or is_location").select(
        "dataset", "column_name", "ordinal", "data_type", "is_date"
    ).collect()
    rows.sort(key=lambda r: (r["dataset"], r["ordinal"]))
    out = []
    for r in rows:
        if r["is_date"]:
            out.append(Derived(r["dataset"], r["column_name"] + DATE_SUFFIX, r["column_name"], "date", r["data_type"]))
        else:
            kind = f"s2cell{level}"
            out.append(Derived(r["dataset"], r["column_name"] + cell_suffix(level), r["column_name"], kind, r["data_type"]))
    return out


def with_derived_text(df: DataFrame, kind: str, value: str, data_type: str, out: str, patterns: tuple[str, ...] = dates.DATE_PATTERNS) -> DataFrame:
    """Append the normalized text of column `value`: the day as yyyy-MM-dd, or the cell token."""
    if kind == "date":
        if data_type in ("date", "timestamp", "timestamp_ntz"):
            return df.withColumn(out, F.to_date(F.col(value).cast("timestamp")).cast("string"))
        return df.withColumn(out, dates.parse_day(F.col(value), patterns).cast("string"))
    level = int(kind[len("s2cell"):])
    return geo.with_location_cell(df, value, out, level)


def with_derived_column(df: DataFrame, d: Derived, patterns: tuple[str, ...] = dates.DATE_PATTERNS) -> DataFrame:
    """Append one derived column computed row by row from its source column."""
    src = _quoted(d.source)
    if d.kind == "date":
        if d.source_type in ("date", "timestamp", "timestamp_ntz"):
            return df.withColumn(d.column_name, F.to_date(src))
        return df.withColumn(d.column_name, dates.parse_day(src.cast("string"), patterns))
    level = int(d.kind[len("s2cell"):])
    tmp = "__src_" + d.column_name
    return geo.with_location_cell(df.withColumn(tmp, src.cast("string")), tmp, d.column_name, level).drop(tmp)


def derived_value_counts(counts: DataFrame, derived: list[Derived], patterns: tuple[str, ...] = dates.DATE_PATTERNS) -> DataFrame | None:
    """Value counts of derived columns, computed from the value counts of their sources."""
    parts = []
    for d in derived:
        src = counts.where((F.col("dataset") == d.dataset) & (F.col("column_name") == d.source))
        text = F.coalesce(F.col("value"), F.col("date_text" if d.kind == "date" else "loc_text"))
        src = with_derived_text(src.select(text.alias("src_text"), "n"), d.kind, "src_text", d.source_type, "value", patterns)
        parts.append(
            src.groupBy("value")
            .agg(F.sum("n").alias("n"))
            .select(
                F.lit(d.dataset).alias("dataset"),
                F.lit(d.column_name).alias("column_name"),
                F.lit(d.kind).alias("kind"),
                F.lit(d.source).alias("derived_from"),
                "value",
                F.lit(None).cast("string").alias("digest"),
                F.lower(F.col("value")).alias("lower_value"),
                "n",
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COUNT_COLUMNS = ["dataset", "column_name", "kind", "derived_from", "value", "digest", "lower_value", "n"]

PROFILE_COLUMNS = [
    "dataset", "column_name", "ordinal", "data_type", "semantic_type", "derived_from",
    "row_count", "null_count", "distinct_count", "distinct_ratio", "is_categorical",
]

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("semantic_type", T.StringType()),
        T.StructField("derived_from", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("distinct_ratio", T.DoubleType()),
        T.StructField("is_categorical", T.BooleanType()),
    ]
)


def profile_tables(
    tables: Mapping[str, DataFrame],
    *,
    date_threshold: float = DATE_THRESHOLD,
    location_threshold: float = LOCATION_THRESHOLD,
    categorical_threshold: float = CATEGORICAL_THRESHOLD,
    level: int = geo.DEFAULT_LEVEL,
    patterns: tuple[str, ...] = dates.DATE_PATTERNS,
    persist: Callable[[DataFrame], DataFrame] | None = None,
) -> CollectionProfile:
    """Profile every column of every table, derived date and location columns included.

    `persist` decides how value counts are kept between the steps that reuse them
    (by default Spark's `persist`); a store passes one that writes them out. It is
    called for the original columns, and then for the derived ones if there are any.
    """
    keep = persist or (lambda counts: counts.persist())
    counts = keep(
        collection_value_counts(tables).select(
            "dataset", "column_name",
            F.lit("none").alias("kind"),
            F.lit(None).cast("string").alias("derived_from"),
            "value", "digest",
            F.coalesce(F.col("lower_key"), F.lower(F.col("value"))).alias("lower_value"),
            "n", "ordinal", "data_type", "loc_text", "date_text",
        )
    )
    stats = with_cardinality(with_shares(column_stats(tables, counts, patterns), date_threshold, location_threshold), categorical_threshold)
    stats = stats.persist()
    derived = derived_columns(stats, level)
    n_original = {name: len(df.columns) for name, df in tables.items()}

    original = stats.select(
        "dataset", "column_name", "ordinal", "data_type", "semantic_type",
        F.lit(None).cast("string").alias("derived_from"),
        "row_count", "null_count", "distinct_count", "distinct_ratio", "is_categorical",
    )
    dcounts = derived_value_counts(counts, derived, patterns)
    profile = original
    all_counts = counts.select(*COUNT_COLUMNS)
    if dcounts is not None:
        dcounts = keep(dcounts)
        spark = counts.sparkSession
        position = {}
        seen: dict[str, int] = {}
        for d in derived:
            position[(d.dataset, d.column_name)] = n_original[d.dataset] + seen.get(d.dataset, 0)
            seen[d.dataset] = seen.get(d.dataset, 0) + 1
        meta = spark.createDataFrame(
            [(d.dataset, d.column_name, position[(d.dataset, d.column_name)], "date" if d.kind == "date" else "string", d.source) for d in derived],
            "dataset string, column_name string, ordinal int, data_type string, derived_from string",
        )
        rows = stats.select("dataset", "row_count").distinct()
        dstats = dcounts.groupBy("dataset", "column_name").agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_count"),
            F.count(F.lit(1)).alias("distinct_count"),
        )
        dprof = (
            meta.join(dstats, ["dataset", "column_name"], "left")
            .join(F.broadcast(rows), "dataset", "left")
            .select(
                "dataset", "column_name", "ordinal", "data_type",
                F.lit("none").alias("semantic_type"),
                "derived_from",
                F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
                F.coalesce("null_count", F.lit(0).cast("bigint")).alias("null_count"),
                F.coalesce("distinct_count", F.lit(0).cast("bigint")).alias("distinct_count"),
            )
        )
        dprof = with_cardinality(dprof, categorical_threshold).select(*PROFILE_COLUMNS)
        profile = original.unionByName(dprof)
        all_counts = all_counts.unionByName(dcounts)
    return CollectionProfile(profile=profile.select(*PROFILE_COLUMNS).persist(), value_counts=all_counts, derived=derived)


def normalized_table(df: DataFrame, derived: list[Derived], patterns: tuple[str, ...] = dates.DATE_PATTERNS) -> DataFrame:
    """The table with its derived columns appended, every original column and row kept."""
    out = df
    for d in derived:
        out = with_derived_column(out, d, patterns)
    return out


def value_dictionary(profile: DataFrame, counts: DataFrame, long_texts: DataFrame | None = None) -> DataFrame:
    """Distinct non-null values of categorical and derived columns, with their row counts."""
    eligible = profile.where(F.col("is_categorical") | F.col("derived_from").isNotNull()).select("dataset", "column_name")
    vals = counts.join(F.broadcast(eligible), ["dataset", "column_name"], "left_semi").where(
        F.col("value").isNotNull() | F.col("digest").isNotNull()
    )
    if long_texts is not None:
        vals = vals.join(long_texts, ["dataset", "column_name", "digest"], "left").withColumn(
            "value", F.coalesce(F.col("value"), F.col("long_value"))
        )
    return vals.select("dataset", "column_name", "kind", "value", "n").withColumnRenamed("n", "n_rows")


def long_texts(tables: Mapping[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame | None:
    """Recover the texts behind digests for the given (dataset, column) pairs.

    Only needed when a categorical column holds texts longer than `LONG_TEXT`; it
    reads just those columns and just their long cells.
    """
    parts = []
    for dataset, column in columns:
        c = _quoted(column).cast("string")
        parts.append(
            tables[dataset].select(c.alias("long_value")).where(F.length("long_value") > LONG_TEXT).distinct().select(
                F.lit(dataset).alias("dataset"),
                F.lit(column).alias("column_name"),
                F.concat(F.lit(DIGEST_MARK), F.md5("long_value")).alias("digest"),
                "long_value",
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def custom_metrics(tables: Mapping[str, DataFrame], metrics: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Run caller-supplied aggregate metrics over every column in one pass per table.

    Each metric maps a column to an aggregate Column whose result is cast to bigint.
    Output: dataset, column_name, metric, value.
    """
    parts = []
    for name, df in tables.items():
        aggs = []
        keys = []
        for i, f in enumerate(df.schema.fields):
            for mname, fn in metrics.items():
                aggs.append(fn(_quoted(f.name)).cast("bigint").alias(f"m{len(aggs)}"))
                keys.append((f.name, mname))
        if not aggs:
            continue
        one = df.agg(*aggs)
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("metric"), F.col(f"m{k}").alias("value")) for k, (c, m) in enumerate(keys)])
        )
        parts.append(one.select(stacked.alias("r")).select(F.lit(name).alias("dataset"), "r.column_name", "r.metric", "r.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_length_metrics() -> dict[str, Callable[[Column], Column]]:
    """Blank-cell count and text length range, measured on each cell's text."""
    return {
        "blank_count": lambda c: F.count_if(c.cast("string").rlike(r"^\s*\z")),
        "max_length": lambda c: F.max(F.length(c.cast("string"))),
        "min_length": lambda c: F.min(F.length(c.cast("string"))),
    }


def approx_cardinality(tables: Mapping[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, one pass per table, no shuffle of values."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        if not fields:
            continue
        one = df.agg(*[F.approx_count_distinct(_quoted(f.name).cast("string") if _profilable(f.dataType) else F.to_json(F.struct(_quoted(f.name))), rsd).alias(f"c{i}") for i, f in enumerate(fields)])
        stacked = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("estimate")) for i, f in enumerate(fields)]))
        parts.append(one.select(stacked.alias("r")).select(F.lit(name).alias("dataset"), "r.column_name", F.col("r.estimate").cast("bigint").alias("estimate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
