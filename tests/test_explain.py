import numpy as np
import pytest

from cartograph.plans.explain import explain_label


def test_side_tables_are_found_and_features_ranked(spark):
    """Made-up machines: one text and one side table tell the cost, the rest is constant, missing or noise."""
    rng = np.random.default_rng(1)
    kinds = rng.integers(0, 3, 300)
    main = [(i, "abc"[k] if i % 50 else None, f"serial {i}", "same", 4.0, float(k + rng.normal(0, 0.1)) if i % 10 else None) for i, k in enumerate(kinds.tolist())]
    side = [(i % 280 if i % 7 else None, float(kinds[i % 280]) * 2 if i % 3 else None) for i in range(900)]
    tables = {
        "machines": spark.createDataFrame(main, "id long, kind string, serial string, same string, flat double, cost double"),
        "log": spark.createDataFrame(side, "unit int, heat double"),
        "other": spark.createDataFrame([(9000 + i, 1.0) for i in range(50)], "unit long, x double"),
    }
    found = {(r.source, r.feature): (r.rows, r.strength) for r in explain_label(tables, "machines", "id", "cost").collect()}
    assert set(found) == {("machines", c) for c in ("kind", "same", "flat")} | {("log.unit", c) for c in ("rows", "avg_heat", "sum_heat", "min_heat", "max_heat")}
    labelled = [r for r in main if r[5] is not None]
    assert found["machines", "flat"] == (len(labelled), 0.0) and found["machines", "same"] == (len(labelled), pytest.approx(0))
    assert found["machines", "kind"][1] > 0.9 and found["log.unit", "avg_heat"][1] > 0.95
    means = {}
    for unit, heat in side:
        if unit is not None and heat is not None:
            means.setdefault(unit, []).append(heat)
    pairs = [(np.mean(means[r[0]]), r[5]) for r in labelled if r[0] in means]
    assert found["log.unit", "avg_heat"] == (len(pairs), pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1] ** 2))
