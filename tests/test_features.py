import json
import statistics

import pytest
from pyspark.sql import functions as F

from cartograph.operators import features as FT
from cartograph.operators.export import export_json_lines

ROWS = [("a", 1.0, "x"), ("b", None, "y"), ("c", 4.0, None), ("d", 7.0, "y"), ("e", 7.0, "z")]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id string, n double, t string")


def test_nulls_get_the_mean_or_the_most_frequent_text(rows):
    filled = {r.id: (r.n, r.t) for r in FT.impute(rows, ["n"], ["t"]).collect()}
    assert filled["b"] == (4.75, "y") and filled["c"] == (4.0, "y") and filled["e"] == (7.0, "z")


def test_index_by_frequency_skips_nulls(rows):
    model, indexed = FT.index_strings(rows, ["t"])
    assert {r.id: r.t_index for r in indexed.collect()} == {"a": 1.0, "b": 0.0, "d": 0.0, "e": 2.0}
    assert list(model.labelsArray[0]) == ["y", "x", "z"]
    assert {r.id: r.t_index_onehot for r in FT.one_hot(indexed, ["t_index"], [3]).collect()}["e"] == [0.0, 0.0]


def test_flags_of_frequent_values(rows):
    flags = {(r.id, r.value): r.flag for r in FT.binarize(rows, "id", "t", limit=2).collect()}
    assert flags == {(i, v): int(t == v) for i, _, t in ROWS for v in ("y", "x")}


def test_scaled_numbers(rows):
    scaled = {r.id: r.n_scaled for r in FT.standardize(rows, "id", ["n"]).collect()}
    known = [n for _, n, _ in ROWS if n is not None]
    assert scaled == {i: None if n is None else pytest.approx((n - 4.75) / statistics.stdev(known)) for i, n, _ in ROWS}


def test_split_is_stable_and_near_its_share(spark):
    ids = spark.range(20_000).select(F.col("id").cast("string").alias("id"))
    split = {r.id: r.s for r in ids.select("id", FT.split_column(F.col("id")).alias("s")).collect()}
    assert 0.28 < sum(s == "test" for s in split.values()) / len(split) < 0.32
    again = ids.where("id % 7 = 0").repartition(5).select("id", FT.split_column(F.col("id")).alias("s")).collect()
    assert all(split[r.id] == r.s for r in again)


def test_slots_with_few_values_are_categorical(spark):
    vectors = spark.range(50).select(F.array(F.col("id").cast("double"), (F.col("id") % 3).cast("double")).alias("v"))
    assert {r.slot: (r.n_values, r.is_categorical) for r in FT.slot_cardinality(vectors, "v").collect()} == {0: (50, False), 1: (3, True)}


def test_export_keeps_nulls_and_quotes(spark):
    table = spark.createDataFrame([(2, 'say "hi"\n'), (1, None)], "`no. 1` int, b string")
    lines = [json.loads(r.json) for r in export_json_lines(table, ["`no. 1`"]).orderBy("line_no").collect()]
    assert lines == [["no. 1", "b"], ["1", None], ["2", 'say "hi"\n']]
