import datetime as dt
import math

import pytest

from cartograph.plans import growing
from cartograph.plans.growing import GrowingProfile
from cartograph.session import scratch_folder

SCHEMA = "id long, day string, `odd name` double, code string"


def rows(first, n, codes=7):
    """Made-up rows: a key, a date text, a number with nulls and NaN, and a code with nulls."""
    day = dt.date(2024, 1, 1)
    number = [None, float("nan"), 2.5]
    return [(i, str(day + dt.timedelta(i % 90)), number[i % 3] if i % 5 else float(i), f"c{i % codes}" if i % 11 else None) for i in range(first, first + n)]


def exact(data):
    """Profile figures counted in plain Python."""
    out = {}
    for at, name in enumerate(["id", "day", "odd name", "code"]):
        values = [r[at] for r in data]
        out[name] = (len(values), values.count(None), len({str(v) for v in values}))
    return out


def found(profile):
    return {r.column_name: r for r in profile.collect()}


def check(profile, data):
    shown = found(profile)
    for name, (n, nulls, distinct) in exact(data).items():
        r = shown[name]
        assert (r.row_count, r.null_count) == (n, nulls)
        assert abs(r.distinct_count - distinct) <= max(1, 0.05 * distinct)
        assert r.is_categorical == (r.distinct_count / n < 0.1)
    return shown


def test_profile_follows_deliveries(spark, monkeypatch):
    parts = {f"part {k}": rows(1000 * k, 300 + 700 * k) for k in range(5)}
    growth = GrowingProfile(spark, scratch_folder(spark, "growing"))
    read = []
    state = growing.column_state
    monkeypatch.setattr(growing, "column_state", lambda df: (read.append(df.count()), state(df))[1])
    data = []
    for name, part in parts.items():
        growth.add(name, spark.createDataFrame(part, SCHEMA))
        data += part
        shown = check(growth.profile(), data)
    assert read == [len(p) for p in parts.values()]
    assert shown["day"].semantic_type == "date" and shown["code"].semantic_type == "none"
    numbers = [r[2] for r in data if r[2] is not None and not math.isnan(r[2])]
    assert shown["odd name"].mean == pytest.approx(sum(numbers) / len(numbers))
    assert (shown["odd name"].smallest, shown["odd name"].largest) == (min(numbers), max(numbers))
    assert {r.delivery for r in growth.history().collect()} == set(parts)

    # Read again without a change; then one delivery anew, with other rows; then from another session.
    before = sorted(growth.profile().collect())
    growth.add("part 2", spark.createDataFrame(parts["part 2"], SCHEMA))
    assert sorted(growth.profile().collect()) == before
    parts["part 1"] = rows(90_000, 50, codes=50)
    growth.add("part 1", spark.createDataFrame(parts["part 1"], SCHEMA))
    check(GrowingProfile(spark, growth.store.root).profile(), sum(parts.values(), []))

    other_order = GrowingProfile(spark, scratch_folder(spark, "growing"))
    for name in reversed(parts):
        other_order.add(name, spark.createDataFrame(parts[name], SCHEMA))
    same = ["column_name", "row_count", "null_count", "distinct_count"]
    assert sorted(other_order.profile().select(same).collect()) == sorted(growth.profile().select(same).collect())


def test_new_columns_and_empty_deliveries(spark):
    growth = GrowingProfile(spark, scratch_folder(spark, "growing"))
    assert growth.profile().count() == 0 and growth.history().count() == 0
    growth.add("none", spark.createDataFrame([], "a int"))
    assert found(growth.profile())["a"].row_count == 0
    growth.add("first", spark.createDataFrame([(1,), (2,)], "a int"))
    growth.add("second", spark.createDataFrame([(3, "x")], "a long, b string"))
    shown = found(growth.profile())
    assert (shown["a"].row_count, shown["a"].null_count, shown["a"].data_type) == (3, 0, "bigint")
    assert (shown["b"].row_count, shown["b"].null_count, shown["b"].distinct_count) == (3, 2, 2)
