import datetime as dt
import random

import pytest

from cartograph.operators.features import aggregate_by_category, aggregate_features, hashed_categories
from cartograph.operators.history import known_before

START = dt.date(2024, 1, 1)
EVENTS = "key long, day date, at int, x double"


def test_only_earlier_days_count(spark):
    rng = random.Random(5)
    events = [(rng.choice([None, 1, 1, 1, 2]), START + dt.timedelta(rng.randint(0, 20)), rng.randint(0, 3), rng.choice([None, rng.random()])) for _ in range(200)]
    events += events[:5] + [(1, None, 0, 1.0)]
    asked = [(k, START + dt.timedelta(d)) for k in (1, 2, 3) for d in (0, 5, 21)] + [(1, START), (None, START), (1, None)]
    expected = {}
    for key, day in asked:
        if key and day:
            earlier = [e for e in events if e[0] == key and e[1] and e[1] < day]
            values = [e[3] for e in earlier if e[3] is not None]
            last = max(((e[1], e[2], -1.0 if e[3] is None else e[3]) for e in earlier), default=(None, None, -1.0))
            mean = pytest.approx(sum(values) / len(values)) if values else None
            expected[key, day] = (len(earlier), mean, last[0], last[1], None if last[2] == -1.0 else last[2])
    frame = spark.createDataFrame(events, EVENTS)
    questions = spark.createDataFrame(asked, "key long, day date")

    def answers(rows):
        return {(r.key, r.day): (r.events, r.avg_x, r.last_day, r.last_at, r.last_x) for r in known_before(questions, rows, ["x"], ["at", "x"]).collect()}

    assert answers(frame) == expected
    later = spark.createDataFrame([(1, START + dt.timedelta(21), 9, 100.0), (2, START + dt.timedelta(40), 9, 100.0)], EVENTS)
    assert answers(frame.unionAll(later)) == expected


def test_category_grain_adds_up_and_hashed_categories_keep_one_row(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["u", "v", None]), rng.choice(["a", "A", None, ""]), f"c{rng.randint(0, 500)}", rng.choice([None, 1.0, 2.0])) for _ in range(400)]
    side = spark.createDataFrame(rows, "user string, kind string, code string, secs double")
    fine = aggregate_by_category(side, "user", ["kind", "code"], ["secs"]).collect()
    assert len(fine) == len({r[:3] for r in rows if r[0]})
    for r in aggregate_features(side, "user", ["secs"]).collect():
        mine = [f for f in fine if f.user == r.user]
        assert sum(f.rows for f in mine) == r.rows == sum(x[0] == r.user for x in rows)
        assert sum(f.sum_secs or 0 for f in mine) == r.sum_secs
    hashed = {r.user: r.categories for r in hashed_categories(side, "user", ["kind", "code"], slots=16).collect()}
    assert set(hashed) == {"u", "v"} and all(len(v) == 16 and sum(v) == 2 * sum(x[0] == u for x in rows) for u, v in hashed.items())
