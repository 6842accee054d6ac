import datetime as dt
import shutil

import pytest

from cartograph.operators.graph import serve_graph
from cartograph.plans.collection import approximate_edges, counted_schema, infer_and_store, profile, profile_and_store
from cartograph.sources.store import VALUE_COUNT_SCHEMA, Store

SKETCHES = "dataset string, column_name string, num_bits bigint, num_hashes int, word_index bigint, bits bigint"
DICTIONARY = "dataset string, column_name string, kind string, value string, n_rows bigint"


def _table(spark, colours, day):
    rows = [(i, colours[i % len(colours)], f"2021-05-{day + i % 2:02d}", None if i % 2 else "") for i in range(40)]
    return spark.createDataFrame(rows, "no int, colour string, day string, note string")


def _stored(store):
    """Every stored table as a list of rows in a fixed order."""
    tables = [store.load_profiles(), store.load_value_counts(), store.load_partitioned("sketches", SKETCHES), store.load_partitioned("value_dictionary", DICTIONARY)]
    tables += [store.load_edges("correlation_edges"), store.load_edges("overlap_edges", counted_schema()), store.load_edges()]
    return [sorted(map(repr, t.collect())) for t in tables]


def test_approximate_edges_read_stored_sketches(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    tables = {name: _table(spark, colours, day) for name, colours, day in (("one", ["red", "blue"], 1), ("two", ["Red", "grey", "blue"], 2), ("other", ["x", "y"], 9))}
    profile_and_store(spark, tables, store)
    infer_and_store(store)
    exact = {(r.dataset1, r.col1, r.dataset2, r.col2): r.value for r in store.load_edges("overlap_edges").collect()}
    monkeypatch.setattr("cartograph.operators.sketches.build_sketches", None)
    found = {(r.dataset1, r.col1, r.dataset2, r.col2): r.value for r in approximate_edges(store).collect()}
    assert exact and all(found[pair] >= value for pair, value in exact.items())


def test_value_counts_are_written_once(spark, tmp_path):
    """Made-up values, two of which differ in case alone."""
    store = Store(spark, str(tmp_path / "store"))
    table = spark.createDataFrame([("Red", "2021-05-01"), ("red", "2021-05-02"), ("x" * 70, "2021-05-02")], "colour string, day string")
    counts = profile({"paints": table}, store).value_counts
    assert all(str(tmp_path) in path for path in counts.inputFiles())
    found = sorted((r["column_name"], r["value"], r["lower_value"], r["n"]) for r in counts.where("digest IS NULL").collect())
    assert found == [
        ("colour", "Red", "red", 1), ("colour", "red", "red", 1), ("day", "2021-05-01", "2021-05-01", 1), ("day", "2021-05-02", "2021-05-02", 2),
        ("day__date", "2021-05-01", "2021-05-01", 1), ("day__date", "2021-05-02", "2021-05-02", 2),
    ]
    long = counts.where("digest IS NOT NULL").collect()
    assert [(r["value"], r["lower_value"] == r["digest"], r["n"]) for r in long] == [(None, True, 1)]
