from cartograph.operators import profiling as P
from cartograph.operators import sketches as S
from cartograph.plans import collection as C
from cartograph.session import METHOD_SETTING
from cartograph.sources.store import Store


def test_categorical_boundary_and_nulls(spark):
    # 100 made-up rows: ten values, nine values, a null-heavy column and text differing only in case and spaces.
    rows = [(i % 10, i % 9, None if i % 3 else "x", ["Issued", "ISSUED", " Issued "][i % 3]) for i in range(100)]
    df = spark.createDataFrame(rows, "ten int, nine int, sparse string, status string")
    stats = P.with_cardinality(P.column_stats({"t": df})).collect()
    by = {r["column_name"]: r for r in stats}
    assert by["ten"]["distinct_count"] == 10 and by["ten"]["is_categorical"] is False
    assert by["nine"]["distinct_count"] == 9 and by["nine"]["is_categorical"] is True
    assert by["sparse"]["distinct_count"] == 2 and by["sparse"]["null_count"] == 66
    assert by["status"]["distinct_count"] == 3
    assert all(r["row_count"] == 100 for r in stats)


def test_empty_table_and_odd_names(spark):
    df = spark.createDataFrame([], "`a.b` string, `with space` int")
    stats = P.with_cardinality(P.with_shares(P.column_stats({"empty": df}))).collect()
    assert sorted(r["column_name"] for r in stats) == ["a.b", "with space"]
    assert all(r["row_count"] == 0 and r["distinct_ratio"] is None and r["is_categorical"] is False for r in stats)
    assert all(r["semantic_type"] == "none" for r in stats)


def test_long_text_counted_exactly(spark):
    long_a = "a" * 500
    long_b = "a" * 499 + "b"
    df = spark.createDataFrame([(long_a,), (long_a,), (long_b,), (None,)], "txt string")
    stat = P.column_stats({"t": df}).collect()[0]
    assert stat["distinct_count"] == 3 and stat["null_count"] == 1


def test_profile_derives_date_and_cell_columns(spark):
    # Made-up rows: nine of ten cells are dates (share 0.9), and every place is a coordinate pair.
    rows = [(f"2020-01-{i + 1:02d}" if i < 9 else "n/a", f"47.{i}, 8.5") for i in range(10)]
    df = spark.createDataFrame(rows, "day string, place string")
    cp = P.profile_tables({"t": df})
    prof = {r["column_name"]: r for r in cp.profile.collect()}
    assert prof["day"]["semantic_type"] == "date" and prof["place"]["semantic_type"] == "location"
    assert prof["day__date"]["derived_from"] == "day" and prof["day__date"]["null_count"] == 1
    assert prof["place__s2cell10"]["ordinal"] == 3
    table = P.normalized_table(df, cp.derived).collect()
    assert len(table) == 10 and table[0]["day__date"].isoformat() == "2020-01-01"


def test_only_columns_with_capitals_are_counted_again_for_sketches(spark, monkeypatch):
    # Made-up rows: two names and two long texts differ only in case; codes and numbers have no capitals.
    long_text = "a long made-up note " * 5
    rows = [("Ann", "x-1", 1, long_text), ("ann", "x-2", 2, long_text.upper()), ("Bob", "x-3", 3, None), (None, "", 3, "short")]
    cp = P.profile_tables({"t": spark.createDataFrame(rows, "name string, code string, number int, note string")})
    compared, set_sizes = [], S.set_sizes
    monkeypatch.setattr(S, "set_sizes", lambda sets: compared.append(sets) or set_sizes(sets))
    found = {r["column_name"]: r["n"] for r in C.lower_sizes(cp.value_counts).collect()}
    assert found == {"name": 2, "code": 3, "number": 3, "note": 2}
    assert {r["column_name"] for r in compared[0].collect()} == {"name", "note"}
    sketches, plain = C.sketches(cp.value_counts), S.build_sketches(C.lower_sets(cp.value_counts))
    assert sketches.exceptAll(plain).count() == 0 and plain.exceptAll(sketches).count() == 0


def test_normalized_copies_are_written_by_compiled_methods(spark, tmp_path, monkeypatch):
    seen, normalized = [], P.normalized_table

    def watched(*args):
        seen.append(int(spark.conf.get(METHOD_SETTING)))
        return normalized(*args)

    monkeypatch.setattr(P, "normalized_table", watched)
    before = spark.conf.get(METHOD_SETTING)
    rows = spark.createDataFrame([("2024-05-06",), ("7/8/2024",)], "day string")
    written = C.write_normalized({"t": rows}, [P.Derived("t", "day__date", "day", "date", "string")], Store(spark, str(tmp_path)))
    assert written == {"t": 2} and seen == [8000] and spark.conf.get(METHOD_SETTING) == before
