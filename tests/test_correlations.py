import datetime as dt

import numpy as np
import pytest

from cartograph.operators import correlations
from cartograph.operators import relationships as R


def test_wide_table_has_the_same_correlations(spark, monkeypatch):
    monkeypatch.setattr(correlations, "BLOCK_COLUMNS", 30)
    monkeypatch.setattr(correlations, "FAN_IN", 2)
    rng = np.random.default_rng(1)
    data = rng.normal(1e6, 1, (200, 70)) + rng.normal(0, 2, (200, 1))
    data[:, 7] = 3.5
    rows = [[None if i % 17 == 0 and j == 9 else float(x) for j, x in enumerate(row)] for i, row in enumerate(data)]
    names = [f"c. {i}" for i in range(70)]
    table = spark.createDataFrame(rows, ", ".join(f"`{n}` double" for n in names)).repartition(7)
    wide = {(r.col1, r.col2): r.r for r in R.correlation_matrix({"t": table}, {"t": names}).collect()}
    monkeypatch.setattr(R, "WIDE_COLUMNS", 1000)
    by_pair = {(r.col1, r.col2): r.r for r in R.correlation_matrix({"t": table}, {"t": names[:12]}).collect()}
    assert len(wide) == 70 * 69 / 2 and all(wide[p] == pytest.approx(r, abs=1e-7) for p, r in by_pair.items())
    expected = np.corrcoef(np.delete(data, [7, 9], axis=1), rowvar=False)
    kept = [n for i, n in enumerate(names) if i not in (7, 9)]
    assert all(wide[kept[i], kept[j]] == pytest.approx(expected[i, j], abs=1e-7) for i in range(68) for j in range(i + 1, 68))
    assert wide["c. 6", "c. 7"] is None


@pytest.mark.parametrize("block", [7, 1000])
def test_series_of_different_datasets(spark, monkeypatch, block):
    """Made-up series with gaps: some share a movement, one is constant, one too short."""
    monkeypatch.setattr(correlations, "BLOCK_SERIES", block)
    rng = np.random.default_rng(2)
    base, series = rng.normal(0, 1, (3, 80)).cumsum(axis=1), {}
    for k in range(40):
        values = base[k % 3] * (-1) ** k + rng.normal(0, 0.5 if k % 4 else 0.05, 80) + 1000
        series[f"d{k % 15:02d}", f"x{k}"] = {d: v for d, v in enumerate(values.tolist()) if rng.random() < 0.8}
    series["e", "constant"], series["e", "short"] = dict.fromkeys(range(80), 5.0), dict(enumerate(base[0, :10].tolist()))
    expected = {}
    for a, x in series.items():
        for b, y in series.items():
            days = sorted(x.keys() & y.keys())
            if a[0] < b[0] and len(days) >= 30 and "constant" not in (a[1], b[1]):
                r = np.corrcoef([x[d] for d in days], [y[d] for d in days])[0, 1]
                if abs(r) > 0.9:
                    expected[a + b] = (len(days), pytest.approx(r))
    start = dt.date(2024, 1, 1)
    rows = [(*name, start + dt.timedelta(d), v) for name, values in series.items() for d, v in values.items()]
    table = spark.createDataFrame(rows, "dataset string, column_name string, day date, value double")
    found = {tuple(r[:4]): (r.days, r.r) for r in correlations.moving_together(table, 0.9, 30).collect()}
    assert found == expected and expected
    assert correlations.moving_together(table.limit(0), 0.9, 30).count() == 0


def test_more_series_are_not_sent_more_often(spark, monkeypatch):
    """Made-up series in ten times as many tiles as there are blocks; every seventh moves alike."""
    assert correlations.series_blocks(20_000) == correlations.series_blocks(500_000) <= 16
    monkeypatch.setattr(correlations, "BLOCK_SERIES", 2)
    monkeypatch.setattr(correlations, "SERIES_BLOCKS", 3)
    start = dt.date(2024, 1, 1)
    rows = [(f"d{k:02d}", "x", start + dt.timedelta(d), float((d * (k % 7 + 2)) % 11)) for k in range(60) for d in range(30)]
    found = correlations.moving_together(spark.createDataFrame(rows, "dataset string, column_name string, day date, value double"), 0.9, 30)
    pairs = [(r.dataset1, r.dataset2) for r in found.collect()]
    alike = {(f"d{j:02d}", f"d{k:02d}") for j in range(60) for k in range(j + 7, 60, 7)}
    assert len(pairs) == len(set(pairs)) and set(pairs) == alike
