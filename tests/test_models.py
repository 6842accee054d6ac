import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartograph.operators.evaluation import classification_metrics, top_k_metrics
from cartograph.operators.features import split_column


def share_right(p, predictions):
    joined = predictions.select("id", "prediction").join(p.table, "id")
    return joined.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def test_metrics_by_hand(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "a"), ("b", "a"), ("b", "b"), ("a", "c")], "prediction string, truth string")
    found = {r.metric: r.value for r in classification_metrics(pairs).collect()}
    precision, recall = {"a": 2 / 3, "b": 1 / 2, "c": 0}, {"a": 2 / 3, "b": 1, "c": 0}
    support = {"a": 3, "b": 1, "c": 1}
    f1 = {k: 2 * precision[k] * recall[k] / (precision[k] + recall[k] or 1) for k in support}
    weighted = {name: sum(v[k] * support[k] for k in support) / 5 for name, v in (("precision", precision), ("recall", recall), ("f1", f1))}
    assert found == pytest.approx({"accuracy": 3 / 5} | {f"weighted_{k}": v for k, v in weighted.items()})
    ranked = spark.createDataFrame([(["a", "b"], "b"), (["a", "b"], "a"), (["c", "b"], "x")], "ranking array<string>, truth string")
    assert [tuple(r) for r in top_k_metrics(ranked, [1, 2]).collect()] == [(1, pytest.approx(1 / 3), pytest.approx(1 / 3)), (2, pytest.approx(2 / 3), pytest.approx(1 / 2))]


def test_days_of_the_calendar(spark):
    from cartograph.operators.features import calendar_features

    days = [dt.date(2023, 12, 31) + dt.timedelta(i) for i in range(9)]
    rows = calendar_features(spark.createDataFrame([(i, f"{d.month}/{d.day}/{d.year}" if i % 2 else str(d)) for i, d in enumerate(days)] + [(99, "unknown")], "id int, day string"), "id", "day").collect()
    for r in rows:
        expected = (None,) * 7 if r.id == 99 else (days[r.id], days[r.id].year, (days[r.id].month + 2) // 3, days[r.id].month, days[r.id].day, days[r.id].isoweekday(), days[r.id].isocalendar().week)
        assert tuple(r)[1:] == expected
