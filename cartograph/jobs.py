"""Ready-to-run jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

`root` holds the collection as `<name>.parquet`. Jobs that store results use a
new folder under the session's `spark.checkpoint.dir`, which on a cluster is
shared storage that survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.operators import graph as G
from cartograph.operators import profiling as P
from cartograph.operators import relationships as R
from cartograph.operators import sketches as S
from cartograph.plans import collection as C
from cartograph.session import scratch_folder
from cartograph.sources.store import Store
from cartograph.sources.tables import COLLECTION, read_tables

NULL_PROFILE_TABLES = COLLECTION + ("posts", "file_listing", "column_notes")
TRAINING_TABLES = ("members", "web_sessions")
MACHINE_TABLES = ("machines", "machine_readings", "repair_orders")


def _stats(spark: SparkSession, root: str, names=COLLECTION) -> DataFrame:
    tables = read_tables(spark, root, names)
    return P.with_cardinality(P.with_shares(P.column_stats(tables)))


# Profiling ---------------------------------------------------------------------------


def schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column with its position, storage type and its dataset's row count."""
    tables = read_tables(spark, root)
    counts = None
    for name, df in tables.items():
        part = df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return P.schema_frame(spark, tables).join(counts, "dataset").select("dataset", "column_name", "ordinal", "data_type", "row_count")


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("dataset", "column_name", "distinct_count", "distinct_ratio")


def categorical_columns(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("dataset", "column_name", "is_categorical")


def categorical_score(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("dataset", "column_name", (F.lit(1.0) - F.col("distinct_ratio")).alias("score"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root, NULL_PROFILE_TABLES).select(
        "dataset", "column_name", "null_count", (F.col("null_count") > 0).alias("has_nulls")
    )


def ml_column_map(spark: SparkSession, root: str) -> DataFrame:
    """Categorical score and null flag per column of the training tables, stored per dataset."""
    out = _stats(spark, root, TRAINING_TABLES).select(
        "dataset", "column_name", "data_type",
        (F.lit(1.0) - F.col("distinct_ratio")).alias("categorical_score"),
        (F.col("null_count") > 0).alias("has_nulls"),
    )
    store = Store(spark, scratch_folder(spark, "column-map"))
    store.save_partitioned("column_map", out)
    return spark.read.parquet(store.path("column_map")).select("dataset", "column_name", "data_type", "categorical_score", "has_nulls")


def detect_date_columns(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("dataset", "column_name", "date_share", "is_date")


def detect_location_columns(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("dataset", "column_name", "location_share", "is_location")


def infer_semantic_types(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("dataset", "column_name", "date_share", "location_share", "semantic_type")


def _distinct_texts(pc: C.ProfiledCollection, d: P.Derived) -> DataFrame:
    """(dataset, column_name, value): every distinct non-null text of a derived column's source, long ones included."""
    src = pc.value_counts.where((F.col("dataset") == d.dataset) & (F.col("column_name") == d.source))
    texts = src.where(F.col("value").isNotNull()).select("dataset", "column_name", "value")
    column = src.sparkSession.createDataFrame([(d.dataset, d.source)], "dataset string, column_name string")
    longs = C.long_text_columns(pc, column)
    return texts if longs is None else texts.unionByName(longs.select("dataset", "column_name", F.col("long_value").alias("value")))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct value of every detected date column with its calendar day."""
    pc = C.profile(read_tables(spark, root))
    date_sources = [d for d in pc.derived if d.kind == "date"]
    parts = []
    for d in date_sources:
        vals = _distinct_texts(pc, d)
        vals = P.with_derived_text(vals, "date", "value", d.source_type, "day")
        parts.append(vals.select("dataset", "column_name", "value", F.col("day").cast("date").alias("day")))
    return _union(parts, spark, "dataset string, column_name string, value string, day date")


def normalize_locations(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct value of every detected location column with its point and level-10 cell."""
    tables = read_tables(spark, root)
    pc = C.profile(tables)
    sources = [d for d in pc.derived if d.kind != "date"]
    parts = []
    for d in sources:
        short = _distinct_texts(pc, d)
        level = int(d.kind[len("s2cell"):])
        cells = P.geo.with_location_cell(short, "value", "cell", level, keep_point=True)
        parts.append(cells.select("dataset", "column_name", "value", "lat", "lng", "cell"))
    return _union(parts, spark, "dataset string, column_name string, value string, lat double, lng double, cell string")


def normalize_table(spark: SparkSession, root: str) -> DataFrame:
    """Permits with a day for issued_on and a level-10 cell for site_location appended."""
    permits = read_tables(spark, root, ["permits"])["permits"]
    derived = [
        P.Derived("permits", "issued_on" + P.DATE_SUFFIX, "issued_on", "date", "string"),
        P.Derived("permits", "site_location" + P.cell_suffix(), "site_location", "s2cell10", "string"),
    ]
    return P.normalized_table(permits, derived)


def write_normalized_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write each dataset that gained derived columns; report what was written."""
    tables = read_tables(spark, root)
    pc = C.profile(tables)
    store = Store(spark, scratch_folder(spark, "normalized"))
    written = C.write_normalized(tables, pc.derived, store)
    per = C.derived_by_dataset(pc.derived)
    rows = [(name, [d.column_name for d in per.get(name, [])], name in per, written[name]) for name in tables]
    return spark.createDataFrame(rows, "dataset string, derived_columns array<string>, written boolean, rows bigint")


def profile_collection(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the collection and store all profiling outputs."""
    store = Store(spark, scratch_folder(spark, "profile"))
    pc = C.profile_and_store(spark, read_tables(spark, root), store)
    return pc.profile


def value_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return C.value_dictionary(C.profile(read_tables(spark, root)))


def column_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Bloom sketch words of every column's lower-cased non-null values, 1% false positives."""
    pc = C.profile(read_tables(spark, root))
    return C.sketches(pc.value_counts)


def custom_metrics(spark: SparkSession, root: str) -> DataFrame:
    return P.custom_metrics(read_tables(spark, root), P.text_length_metrics())


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_cardinality(read_tables(spark, root))


def profile_store(spark: SparkSession, root: str) -> DataFrame:
    """Store profiles partitioned by dataset, then read back those of permits."""
    store = Store(spark, scratch_folder(spark, "profiles"))
    store.save_profiles(C.profile(read_tables(spark, root)).profile)
    return store.load_profiles("permits")


# Relationships -----------------------------------------------------------------------


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return C.correlations(C.profile(read_tables(spark, root)))


def correlation_edges(spark: SparkSession, root: str) -> DataFrame:
    return R.correlation_edges(correlation_matrix(spark, root))


def _overlap(spark: SparkSession, root: str):
    pc = C.profile(read_tables(spark, root))
    sets = R.value_sets(pc.profile, pc.value_counts).persist()
    cands = R.join_candidates(pc.profile, sets)
    return pc, sets, cands, R.column_overlap(cands, sets)


def join_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _overlap(spark, root)[2]


def column_overlap(spark: SparkSession, root: str) -> DataFrame:
    return _overlap(spark, root)[3]


def join_edges(spark: SparkSession, root: str) -> DataFrame:
    return R.overlap_edges(_overlap(spark, root)[3], kinds=["none"], with_counts=False)


def date_edges(spark: SparkSession, root: str) -> DataFrame:
    return R.overlap_edges(_overlap(spark, root)[3], kinds=["date"], with_counts=False)


def location_edges(spark: SparkSession, root: str) -> DataFrame:
    overlap = _overlap(spark, root)[3]
    return R.overlap_edges(overlap.where(F.col("kind").startswith("s2cell")), with_counts=False)


def _probe_pairs(cands: DataFrame) -> DataFrame:
    a = cands.select(F.col("dataset").alias("dataset_a"), F.col("column_name").alias("col_a"), "kind", F.col("n_values").alias("size_a"))
    b = cands.select(F.col("dataset").alias("dataset_b"), F.col("column_name").alias("col_b"), "kind")
    return a.join(b, "kind").where(F.col("dataset_a") != F.col("dataset_b"))


def sketch_probe(spark: SparkSession, root: str) -> DataFrame:
    """For every ordered candidate pair: A's set size, exact matches in B, and sketch matches."""
    _, sets, cands, _ = _overlap(spark, root)
    plain = sets.select("dataset", "column_name", "value")
    sketches = S.build_sketches(plain)
    pairs = _probe_pairs(cands)
    found = S.probe(plain, sketches, pairs.select("dataset_a", "col_a", "dataset_b", "col_b"))
    left = sets.select(F.col("dataset").alias("dataset_a"), F.col("column_name").alias("col_a"), "kind", "value")
    right = sets.select(F.col("dataset").alias("dataset_b"), F.col("column_name").alias("col_b"), "kind", "value")
    exact = (
        left.join(right, ["kind", "value"]).where(F.col("dataset_a") != F.col("dataset_b"))
        .groupBy("dataset_a", "col_a", "dataset_b", "col_b").agg(F.count(F.lit(1)).alias("exact"))
    )
    return (
        pairs.join(found, ["dataset_a", "col_a", "dataset_b", "col_b"])
        .join(exact, ["dataset_a", "col_a", "dataset_b", "col_b"], "left")
        .select("dataset_a", "col_a", "dataset_b", "col_b", "size_a", F.coalesce("exact", F.lit(0).cast("bigint")).alias("exact"), "found")
    )


def approx_join_edges(spark: SparkSession, root: str) -> DataFrame:
    """Profile and store the collection, then score edges from its stored sketches."""
    store = Store(spark, scratch_folder(spark, "sketch-edges"))
    C.profile_and_store(spark, read_tables(spark, root), store)
    return C.approximate_edges(store)


def infer_relationship_edges(spark: SparkSession, root: str) -> DataFrame:
    """Profile and store the collection, then score stored value sets into stored edges."""
    store = Store(spark, scratch_folder(spark, "edges"))
    C.profile_and_store(spark, read_tables(spark, root), store)
    return C.infer_and_store(store)


def build_relationship_graph(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, scratch_folder(spark, "graph"))
    return C.discover(spark, read_tables(spark, root), store)


def edge_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the relationship table, write it again (replacing), and read it back."""
    edges = build_relationship_graph(spark, root)
    store = Store(spark, scratch_folder(spark, "edge-store"))
    store.save_edges(edges)
    store.save_edges(edges)
    return store.load_edges()


def connect_two_datasets(spark: SparkSession, root: str, first: str = "inspections", second: str = "permits") -> DataFrame:
    """Which columns connect two datasets: join, date and location edges with their counts."""
    pc = C.profile(read_tables(spark, root, [first, second]))
    _, edges = C.relationship_edges(pc.profile, pc.value_counts)
    d1, d2 = sorted([first, second])
    return edges.where((F.col("dataset1") == d1) & (F.col("dataset2") == d2)).select(
        "dataset1", "col1", "dataset2", "col2", "relationship", "value", *R.COUNT_COLUMNS
    )


def discover_key_references(spark: SparkSession, root: str) -> DataFrame:
    """Which columns refer to another dataset's key, and how many rows refer to nothing."""
    from cartograph.operators.references import key_references

    return key_references(read_tables(spark, root, COLLECTION + MACHINE_TABLES))


def align_by_day_and_place(spark: SparkSession, root: str) -> DataFrame:
    """Permits issued and inspections made per calendar day and level-10 cell."""
    from cartograph.operators.alignment import count_by_day_and_place

    t = read_tables(spark, root, ["permits", "inspections"])
    return count_by_day_and_place({"permits": (t["permits"], "issued_on", "site_location"), "inspections": (t["inspections"], "inspected", "point")})


def link_by_place(spark: SparkSession, root: str) -> DataFrame:
    """The nearest permit within 50 m of each inspection, by coordinates alone."""
    from cartograph.functions.geo import parse_point
    from cartograph.operators.places import nearest_places

    t = read_tables(spark, root, ["permits", "inspections"])
    rows = t["inspections"].select(F.col("inspection_id").alias("id"), parse_point(F.col("point")).alias("p")).select("id", "p.*")
    places = t["permits"].select(F.col("permit_no").alias("name"), parse_point(F.col("site_location")).alias("p")).select("name", "p.*")
    found = nearest_places(rows, places, metres=50)
    return found.select(F.col("id").alias("inspection_id"), F.col("name").alias("permit_no"), F.col("metres").alias("distance_m"), F.col("near").alias("permits_near"))


# Graph -------------------------------------------------------------------------------


def _graph_edges(spark: SparkSession, root: str) -> DataFrame:
    return build_relationship_graph(spark, root)


def graph_filter(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_filter(_graph_edges(spark, root), "inspections", G.ALL)


def graph_groups(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_groups(_graph_edges(spark, root))


def graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_nodes(_graph_edges(spark, root))


def graph_links(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_links(_graph_edges(spark, root))


def graph_document(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_document(_graph_edges(spark, root))


def serve_graph(spark: SparkSession, root: str) -> DataFrame:
    return G.serve_graph(_graph_edges(spark, root), "permits", G.ALL)


def _union(parts, spark, schema):
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# Sources, SQL and edits ---------------------------------------------------------------


def list_collection(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.sources.files import list_collection as listed

    return listed(read_tables(spark, root, ["file_listing"])["file_listing"])


def incremental_profile(spark: SparkSession, root: str) -> DataFrame:
    """Follow the folder's listings: which datasets each one makes profile again, keep or drop, and keep a store in step."""
    from cartograph.plans.refresh import follow_listings

    store = Store(spark, scratch_folder(spark, "listings"))
    return follow_listings(spark, read_tables(spark, root, ["file_listing"])["file_listing"], store)


def _sql_tables(spark: SparkSession, root: str, names) -> dict:
    return read_tables(spark, root, names)


def run_sql(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.plans import sql

    return sql.run_sql(spark, _sql_tables(spark, root, COLLECTION + ("posts",)), sql.DESTINATION_ACTIVITY)


def sql_filter_project(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.plans import sql

    return sql.run_sql(spark, _sql_tables(spark, root, ["permits"]), sql.PERMITS_ISSUED_ABOVE_100K)


def sql_aggregate(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.plans import sql

    return sql.run_sql(spark, _sql_tables(spark, root, ["web_sessions"]), sql.SESSIONS_PER_DEVICE)


def sql_join(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.plans import sql

    return sql.run_sql(spark, _sql_tables(spark, root, ["inspections", "permits"]), sql.INSPECTIONS_WITH_PERMITS)


def sql_sort_limit(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.plans import sql

    return sql.run_sql(spark, _sql_tables(spark, root, ["permits"]), sql.TOP_20_PERMITS_BY_COST)


def sql_set_ops(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.plans import sql

    return sql.run_sql(spark, _sql_tables(spark, root, ["inspections", "permits"]), sql.CITED_PERMIT_NUMBERS)


def sql_scalar_functions(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.plans import sql

    return sql.run_sql(spark, _sql_tables(spark, root, ["members"]), sql.MEMBER_SCALAR_FUNCTIONS)


def result_export(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.export import export_json_lines

    return export_json_lines(sql_sort_limit(spark, root), ["rank"])


def edit_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Merge analysts' edits into the stored profile and store the merged profile."""
    from cartograph.operators.overrides import merge_edits

    store = Store(spark, scratch_folder(spark, "edited-profile"))
    pc = C.profile(read_tables(spark, root))
    store.save_profiles(pc.profile)
    notes = read_tables(spark, root, ["column_notes"])["column_notes"]
    merged = merge_edits(store.load_profiles(), notes)
    store.save_partitioned("edited_profiles", merged)
    return spark.read.parquet(store.path("edited_profiles")).select(
        "dataset", "column_name", "semantic_type", "is_categorical", "is_id", "is_label", "note", "edited"
    )


# Trends over stored posts --------------------------------------------------------------

TREND_KEYWORDS = ("lolo", "urzem")


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_tables(spark, root, ["posts"])["posts"]


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.streaming import trends as W

    return W.mentions(_posts(spark, root))


def _counts(spark: SparkSession, root: str, length: int) -> DataFrame:
    from cartograph.streaming import trends as W

    return W.window_counts(W.on_time_panes(_posts(spark, root)), length)


def tag_counts_10s(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root, 10).select("window_start", "window_end", "tag", "mentions")


def tag_counts_60s(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root, 60).select("window_start", "window_end", "tag", "mentions")


def distinct_tags(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.streaming import trends as W

    panes = W.on_time_panes(_posts(spark, root)).persist()
    counts = W.window_counts(panes, 10).unionByName(W.window_counts(panes, 60))
    return W.distinct_tags(counts)


def top_tags(spark: SparkSession, root: str) -> DataFrame:
    """Backfill over all stored posts (no post is late): top ten tags per 60-second window."""
    from cartograph.streaming import trends as W

    return W.trending(_posts(spark, root), lengths=(60,), drop_late=False).select(*W.RANKED_COLUMNS)


def late_post_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Posts the trend ranking drops for lateness, stored apart from the trends."""
    from cartograph.streaming import trends as W

    out = scratch_folder(spark, "quarantine")
    W.quarantine(W.late_flags(_posts(spark, root))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def filtered_trending_tags(spark: SparkSession, root: str) -> DataFrame:
    """Top ten tags per 10-second window among posts that mention one of the keywords."""
    from cartograph.streaming import trends as W

    kept = W.keyword_filter(_posts(spark, root), TREND_KEYWORDS)
    return W.trending(kept, lengths=(10,)).select(*W.RANKED_COLUMNS)


# Feature preparation and models ---------------------------------------------------------

MEMBER_IDS = {"members": "member_id", "web_sessions": "user_id"}
LABEL = "country_destination"
INDEXED = ["gender", "signup_method", "language", "affiliate_channel", "affiliate_provider",
           "first_affiliate_tracked", "signup_app", "first_device_type", "first_browser"]


def _members(spark: SparkSession, root: str) -> DataFrame:
    return read_tables(spark, root, ["members"])["members"]


def _training(spark: SparkSession, root: str) -> dict:
    return read_tables(spark, root, TRAINING_TABLES)


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.features import column_roles as roles

    return roles(_stats(spark, root, TRAINING_TABLES), MEMBER_IDS, LABEL)


def aggregate_features(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.features import aggregate_features as agg

    return agg(_training(spark, root)["web_sessions"], "user_id", ["secs_elapsed"])


def aggregate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """What each user did, how often and for how long."""
    from cartograph.operators.features import aggregate_by_category as by_category

    categories = ["action", "action_type", "action_detail", "device_type"]
    return by_category(read_tables(spark, root, ["web_sessions"])["web_sessions"], "user_id", categories, ["secs_elapsed"])


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Per repair what its machine's readings and repairs before that day tell."""
    from cartograph.functions.dates import parse_day
    from cartograph.operators.history import known_before

    t = read_tables(spark, root, ["repair_orders", "machine_readings"])
    repairs = t["repair_orders"].select("order_no", F.col("machine").alias("key"), parse_day(F.col("opened_on")).alias("day"), "labour_hours")
    readings = t["machine_readings"].select(F.col("unit_id").alias("key"), F.to_date("read_at").alias("day"), "read_at", "vibration", "heat")
    seen = known_before(repairs, readings, ["vibration", "heat"], latest=["read_at", "vibration"]).withColumnRenamed("events", "readings").drop("last_day")
    earlier = known_before(repairs, repairs, ["labour_hours"]).withColumnRenamed("events", "earlier_repairs")
    joined = repairs.join(seen, ["key", "day"], "left").join(earlier, ["key", "day"], "left")
    return joined.select(
        "order_no", "day", F.coalesce("readings", F.lit(0)).alias("readings"), "last_read_at", "last_vibration", "avg_vibration", "avg_heat",
        F.coalesce("earlier_repairs", F.lit(0)).alias("earlier_repairs"), "avg_labour_hours", F.datediff("day", "last_day").alias("days_since_repair"),
    )


def join_features(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators import features as FT

    t = _training(spark, root)
    return FT.join_features(t["members"], "member_id", FT.aggregate_features(t["web_sessions"], "user_id", ["secs_elapsed"]), "user_id", "web_sessions_")


def drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    return join_features(spark, root).na.drop("any")


def impute_nulls(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.features import impute

    text = ["date_account_created", "date_first_booking", "first_affiliate_tracked"]
    out = impute(_members(spark, root), ["age"], text)
    return out.select("member_id", "date_account_created", "date_first_booking", "age", "first_affiliate_tracked", "country_destination")


def index_strings(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.features import index_strings as idx

    _, out = idx(_members(spark, root), INDEXED)
    return out.select("member_id", *[f"{c}_index" for c in INDEXED])


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.features import index_strings as idx
    from cartograph.operators.features import one_hot

    model, indexed = idx(_members(spark, root), INDEXED)
    sizes = [len(labels) for labels in model.labelsArray]
    encoded = one_hot(indexed, [f"{c}_index" for c in INDEXED], sizes)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_index_onehot").alias("onehot")) for c in INDEXED]))
    return encoded.select("member_id", rows.alias("r")).select("member_id", "r.column_name", "r.onehot")


def binarize_categorical(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.features import binarize

    return binarize(_members(spark, root), "member_id", "first_device_type", 20)


def date_features(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.features import calendar_features

    return calendar_features(_members(spark, root), "member_id", "date_account_created")


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.features import standardize

    return standardize(_members(spark, root), "member_id", ["age", "signup_flow"])


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Members with an age: [age, signup_flow, one-hot signup_method, one-hot signup_app]; id and label left out."""
    from cartograph.operators.features import index_strings as idx
    from cartograph.operators.features import one_hot

    rows = _members(spark, root).where(F.col("age").isNotNull())
    model, indexed = idx(rows, ["signup_method", "signup_app"], handle_invalid="error")
    encoded = one_hot(indexed, ["signup_method_index", "signup_app_index"], [len(x) for x in model.labelsArray])
    numbers = F.array("age", F.col("signup_flow").cast("double"))
    features = F.concat(numbers, "signup_method_index_onehot", "signup_app_index_onehot")
    return encoded.select("member_id", features.alias("features"), F.col(LABEL).alias("label"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.features import split_column

    return _members(spark, root).select("member_id", split_column(F.col("member_id")).alias("split"))


def index_vector_features(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.features import slot_cardinality

    return slot_cardinality(assemble_features(spark, root), "features")


def problem_type(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.models import problem_type as kind

    stats = _stats(spark, root, ["members"]).where(F.col("column_name").isin(LABEL, "age", "signup_flow", "gender"))
    return stats.select(F.col("column_name").alias("label"), kind(F.col("distinct_count"), F.col("row_count")).alias("problem_type"))


def _prepared(spark: SparkSession, root: str, booked: bool = False):
    from cartograph.operators.models import Prepared, prepare_members

    t = _training(spark, root)
    p = prepare_members(t["members"], t["web_sessions"], reveals_label=booked)
    if booked:
        table = p.table.withColumn("booked", (F.col(LABEL) != "none").cast("int").cast("string"))
        p = Prepared(table, p.id_column, "booked", p.numeric, p.categorical)
    return p


def decision_tree(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.models import predict_labels

    return predict_labels(_prepared(spark, root), "decision_tree").select("member_id", "prediction")


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.models import predict_labels

    return predict_labels(_prepared(spark, root), "random_forest").select("member_id", "prediction")


def mlp_classifier(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.models import predict_labels

    return predict_labels(_prepared(spark, root), "mlp").select("member_id", "prediction")


def linear_model(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.models import binary_predictions

    return binary_predictions(_prepared(spark, root, booked=True), "logistic_regression").select("member_id", "probability", "prediction")


def gbt_classifier(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.models import binary_predictions

    return binary_predictions(_prepared(spark, root, booked=True), "gbt").select("member_id", "prediction")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.models import compare

    return compare(_prepared(spark, root))


def ensemble_predict(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.models import ensemble

    return ensemble(_prepared(spark, root))


def gbt_regression(spark: SparkSession, root: str) -> DataFrame:
    from cartograph.operators.models import fee_regression

    return fee_regression(read_tables(spark, root, ["permits"])["permits"])


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and label-weighted precision, recall and F1 of a stand-in rule against the destinations."""
    from cartograph.operators.evaluation import classification_metrics

    m = _members(spark, root)
    preds = m.select(F.when(F.col("signup_method") == "facebook", "US").otherwise("none").alias("prediction"), F.col(LABEL).alias("truth"))
    return classification_metrics(preds)


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hit rate and reciprocal rank at k = 1, 2, 3 of a language-based ranking of destinations."""
    from cartograph.operators.evaluation import top_k_metrics

    by_language = {"fr": "FR", "it": "IT", "es": "ES", "de": "DE", "nl": "NL", "pt": "PT"}
    lang = F.col("language")
    ranked = F.when(lang.isin(*by_language), F.array(F.element_at(F.create_map(*[x for kv in by_language.items() for x in map(F.lit, kv)]), lang), F.lit("none"), F.lit("US"))).otherwise(
        F.array(F.lit("none"), F.lit("US"), F.lit("other"))
    )
    return top_k_metrics(_members(spark, root).select(ranked.alias("ranking"), F.col(LABEL).alias("truth")), [1, 2, 3])


def decode_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Indexes of each member's own label, decoded back to label text."""
    from pyspark.ml.feature import IndexToString

    from cartograph.operators.features import index_strings as idx

    model, indexed = idx(_members(spark, root), [LABEL], handle_invalid="error")
    decoded = IndexToString(inputCol=f"{LABEL}_index", outputCol="label", labels=model.labelsArray[0]).transform(indexed)
    return decoded.select("member_id", F.col(f"{LABEL}_index").alias("label_index"), "label")


def auto_train_destination(spark: SparkSession, root: str) -> DataFrame:
    """Profile members and sessions, prepare features from the profile, fit, store the model, predict held-out members."""
    from cartograph.operators.features import column_roles as roles_of
    from cartograph.operators.models import Prepared, classifier, fit_classifier, member_table

    tables = _training(spark, root)
    stats = _stats(spark, root, TRAINING_TABLES)
    roles = {(r["dataset"], r["column_name"]): r["role"] for r in roles_of(stats, MEMBER_IDS, LABEL).collect()}
    types = {(r["dataset"], r["column_name"]): r["data_type"] for r in stats.select("dataset", "column_name", "data_type").collect()}
    measures = [c for (d, c), role in roles.items() if d == "web_sessions" and role == "measure" and types[(d, c)] in ("double", "int", "bigint")]
    table = member_table(tables["members"], tables["web_sessions"], measures)
    keys = [c for (d, c), role in roles.items() if d == "members" and role == "key"]
    numeric = [c for (d, c), role in roles.items() if d == "members" and role == "measure"]
    numeric += [c for c in table.columns if c.startswith("web_sessions_")]
    if any(role == "date" for (d, _), role in roles.items() if d == "members"):
        numeric += [c for c in ("created_year", "created_month") if c in table.columns]
    prepared = Prepared(table, "member_id", LABEL, numeric, keys)
    model, _, test = fit_classifier(prepared, classifier("random_forest"))
    store = Store(spark, scratch_folder(spark, "auto-train"))
    model.write().overwrite().save(store.path("model"))
    predicted = model.transform(test).select("member_id", F.col("predicted_label").alias("prediction"), F.col(LABEL).alias("truth"))
    predicted.agg(F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("held_out_accuracy")).write.mode("overwrite").parquet(store.path("metrics"))
    everyone = table.select("member_id", (F.col("split") == "test").alias("is_test"))
    return everyone.join(predicted.select("member_id", "prediction"), "member_id", "left")


def train_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Learn the state and the hourly cost of machines from their own columns, readings and repairs."""
    from cartograph.plans.training import prepare, train

    t = read_tables(spark, root, MACHINE_TABLES)
    sides = {"machine_readings": (t["machine_readings"], "unit_id"), "repair_orders": (t["repair_orders"], "machine")}
    rows = prepare(t["machines"], "machine_id", sides, ["state", "hourly_cost"])
    store = Store(spark, scratch_folder(spark, "machine-models"))
    return train(rows, "state", store).unionByName(train(rows, "hourly_cost", store))
