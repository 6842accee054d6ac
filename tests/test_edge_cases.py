"""Small made-up rows for cases that stored tables rarely hold."""

import datetime

import pytest
from pyspark.sql import functions as F

from cartograph import jobs
from cartograph.operators import features, overrides
from cartograph.operators import profiling as P
from cartograph.session import scratch_folder
from cartograph.sources.store import Store
from cartograph.streaming.trends import TrendStream

LONG_DATE = "2024-03-05 " + "written in the margin of a very long note " * 3


def test_long_texts_keep_their_day(spark, tmp_path):
    rows = [(f"2024-01-{i:02d}",) for i in range(1, 29)] + [(LONG_DATE,), (None,)]
    table = spark.createDataFrame(rows, "seen_on string")
    pc = P.profile_tables({"notes": table})
    derived = pc.profile.where("column_name = 'seen_on__date'").first()
    assert (derived["null_count"], derived["distinct_count"]) == (1, 30)
    days = {r["value"] for r in pc.value_counts.where("column_name = 'seen_on__date'").collect()}
    copy = P.with_derived_column(table, pc.derived[0])
    assert days == {r[0] and str(r[0]) for r in copy.select("seen_on__date").collect()} and "2024-03-05" in days


def test_long_dates_are_normalized(spark, monkeypatch):
    table = spark.createDataFrame([(f"2024-01-{i:02d}",) for i in range(1, 29)] + [(LONG_DATE,)], "seen_on string")
    monkeypatch.setattr(jobs, "read_tables", lambda *_: {"notes": table})
    days = {r["value"]: r["day"] for r in jobs.normalize_dates(spark, "").collect()}
    assert len(days) == 29 and days[LONG_DATE] == datetime.date(2024, 3, 5)


def test_blank_cells_of_any_white_space(spark):
    table = spark.createDataFrame([("",), (" \t",), ("\n",), ("x",), (None,)], "c string")
    assert table.agg(P.text_length_metrics()["blank_count"](F.col("c"))).first()[0] == 3


def test_one_hot_drops_the_last_category(spark):
    table = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (1.0, 0.0)], "a double, b double")
    rows = features.one_hot(table, ["a", "b"], [3, 1]).collect()
    assert [(r["a_onehot"], r["b_onehot"]) for r in rows] == [([1.0, 0.0], []), ([0.0, 0.0], []), ([0.0, 1.0], [])]


def test_text_that_is_no_boolean_leaves_an_earlier_edit(spark):
    profile = spark.createDataFrame([("d", "c", "none", False)], "dataset string, column_name string, semantic_type string, is_categorical boolean")
    edits = [("d", "c", "is_id", value, datetime.datetime(2024, 1, day), "ann") for day, value in ((1, "true"), (2, "maybe"))]
    schema = "dataset string, column_name string, property string, value string, edited_at timestamp, editor string"
    assert overrides.merge_edits(profile, spark.createDataFrame(edits, schema)).first()["is_id"]
    cleared = [*edits, ("d", "c", "is_id", "", datetime.datetime(2024, 1, 3), "ann")]
    assert not overrides.merge_edits(profile, spark.createDataFrame(cleared, schema)).first()["is_id"]


def test_edges_stay_readable_until_new_ones_are_published(spark, monkeypatch):
    store = Store(spark, scratch_folder(spark, "edges"))
    edges = lambda n: spark.createDataFrame([(n,)], "n long")
    store.save_edges(edges(1))
    with monkeypatch.context() as patch:
        patch.setattr("cartograph.sources.store._write_pointer", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError, match="lost"):
            store.save_edges(edges(2))
    assert store.load_edges(schema="n long").collect() == [(1,)]
    store.save_edges(edges(3))
    assert store.load_edges(schema="n long").collect() == [(3,)]


def test_missing_stream_state_fails_instead_of_counting_as_empty(spark):
    stream = TrendStream(scratch_folder(spark, "trends"))
    assert stream._state(spark, "open", -1, "n long").count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream._state(spark, "open", 3, "n long").count()
