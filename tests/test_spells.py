import datetime as dt
import os
import random

from cartograph.session import scratch_folder
from cartograph.streaming import spells
from cartograph.streaming import trends as W

T0 = dt.datetime(2024, 6, 1)


def islands(rows):
    """Unbroken runs of windows per tag, in plain Python."""
    out = []
    for tag in {r[1] for r in rows}:
        last = None
        for start, _, mentions, rank in sorted(r for r in rows if r[1] == tag):
            if last == start - 2:
                first, _, n, best, peak = out.pop()[1:]
                out.append((tag, first, start, n + 1, min(best, rank), max(peak, mentions)))
            else:
                out.append((tag, start, start, 1, rank, mentions))
            last = start
    return sorted(out)


def test_spells_are_written_once_across_restarts(spark):
    base = scratch_folder(spark, "spells")
    rng = random.Random(3)  # made-up rankings: tags come and go
    rows = [(2 * w, f"#t{k}", rng.randint(1, 9), k + 1) for w in range(60) for k in range(4) if rng.random() < 0.7]
    for run in range(3):
        part = [(10, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 10), tag, n, rank) for s, tag, n, rank in rows if s // 40 == run]
        spark.createDataFrame(part, W.TREND_SCHEMA).coalesce(1).write.parquet(os.path.join(base, "trends", f"batch_id={run}"))
        spells.follow_spells(spark, os.path.join(base, "trends"), 10, os.path.join(base, "out"), os.path.join(base, "checkpoint")).awaitTermination()
    still_open = spells.open_spells(spark, os.path.join(base, "checkpoint"))
    found = spells.ended_spells(spark, os.path.join(base, "out")).unionByName(still_open).collect()
    seconds = [(r.tag, int((r.first_window - T0).total_seconds()), int((r.last_window - T0).total_seconds()), *r[3:]) for r in found]
    assert sorted(seconds) == islands(rows)
    assert still_open.count() <= 4
