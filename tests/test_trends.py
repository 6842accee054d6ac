import datetime as dt
import os
import random
import re

from cartograph.session import scratch_folder
from cartograph.streaming import trends as W

T0 = dt.datetime(2024, 6, 1, 18, 0, 0)


def _posts(spark, rows):
    # Made-up posts: (post_id, created offset s, received offset s, text).
    data = [(pid, T0 + dt.timedelta(seconds=c), T0 + dt.timedelta(seconds=r), "a", text) for pid, c, r, text in rows]
    return spark.createDataFrame(data, "post_id bigint, created_at timestamp, received_at timestamp, author string, text string")


def _brute_force_late(rows, lateness=60):
    late = set()
    for pid, c, r, _ in rows:
        earlier = [c2 for _, c2, r2, _ in rows if r2 < r]
        if earlier and max(earlier) - c > lateness:
            late.add(pid)
    return late


def test_lateness_matches_brute_force(spark):
    rows = [(1, 0, 1, "#a"), (2, 100, 101, "#b"), (3, 30, 102, "#a late"), (4, 41, 103, "#a ok"), (5, 200, 103, "#c"),
            (6, 140, 103.5, "#d same chunk later"), (7, 139, 200, "#e"), (8, 300, 200, "#f tie")]
    flagged = W.late_flags(_posts(spark, rows)).collect()
    assert {r["post_id"] for r in flagged if r["late"]} == _brute_force_late(rows)


def test_hashtag_rules(spark):
    rows = [(1, 0, 1, "#Rain #rain, not#tag # x\n#next  #rain")]
    tags = [r["tag"] for r in W.mentions(_posts(spark, rows)).orderBy("position").collect()]
    assert tags == ["#Rain", "#rain,", "#", "#rain"]


def test_windows_and_tie_at_rank_ten(spark):
    # Eleven tags with one mention each at second 5: a tie at rank 10 is broken by tag.
    text = " ".join(f"#t{i:02d}" for i in range(11))
    ranked = W.trending(_posts(spark, [(1, 5, 6, text)]), lengths=(10,)).collect()
    starts = sorted({r["window_start"] for r in ranked})
    assert [s.second for s in starts] == [56, 58, 0, 2, 4]
    first = sorted((r["rank"], r["tag"]) for r in ranked if r["window_start"] == starts[0])
    assert len(first) == 10 and first[-1] == (10, "#t09")


def test_keyword_filter(spark):
    rows = [(1, 0, 1, "hello #Rain"), (2, 0, 1, "RAIN today"), (3, 0, 1, "rainy"), (4, 0, 1, "no")]
    kept = {r["post_id"] for r in W.keyword_filter(_posts(spark, rows), ["rain"]).collect()}
    assert kept == {1, 2}
    assert W.keyword_filter(_posts(spark, rows), []).count() == 4


def test_lateness_over_days_matches_brute_force(spark, monkeypatch):
    """Made-up arrivals over two days, with small blocks so that each level of the running maximum counts."""
    monkeypatch.setattr(W, "BLOCK_CHUNKS", 16)
    rng = random.Random(9)
    received = sorted(rng.choice([rng.randint(0, 40), rng.randint(0, 172_800)]) + rng.random() for _ in range(300))
    rows = [(i, r - rng.choice([0, 1, 59, 61, 5000]), r, "#x") for i, r in enumerate(received)]
    flagged = W.late_flags(_posts(spark, rows)).collect()
    assert len(flagged) == 300 and {r["post_id"] for r in flagged if r["late"]} == _brute_force_late(rows)


def test_old_state_of_a_stream_is_removed(spark):
    stream = W.TrendStream(scratch_folder(spark, "trend-state"))
    for batch in range(6):
        rows = [(k, 100 * batch + k, 100 * batch + k + 1, f"#t{k % 3}") for k in range(50)]
        stream.process(_posts(spark, rows), batch)
        stream.process(_posts(spark, rows), batch)  # a batch that comes again after a restart
    stream.finish(spark)
    assert sorted(os.listdir(stream.path("open"))) == sorted(os.listdir(stream.path("horizon"))) == ["batch_id=4", "batch_id=5", "batch_id=6"]
    every = [(100 * b + k, 100 * b + k, 100 * b + k + 1, f"#t{k % 3}") for b in range(6) for k in range(50)]
    batch = W.trending(_posts(spark, every)).select(*[f.name for f in W.TREND_SCHEMA.fields])
    assert sorted(stream.trends(spark).collect()) == sorted(batch.collect())


def test_all_tasks_rank_windows(spark, monkeypatch, capsys):
    """Counts spread over windows stay where their tag is, and only ranked rows are brought into one file."""
    stream, plans = W.TrendStream(scratch_folder(spark, "trend-plan")), {}

    def explained(df, name, batch_id):
        df.collect()
        df.explain()
        plans[name] = capsys.readouterr().out

    monkeypatch.setattr(stream, "_write", explained)
    stream.process(_posts(spark, [(k, k, k + 1, f"#t{k % 3}") for k in range(200)]), 0)
    assert "WindowGroupLimit" in plans["trends"] and "Coalesce" not in plans["trends"]
    assert not re.search(r"hashpartitioning\([^)]*start#\w+, tag#", plans["trends"])
