import numpy as np
import pytest

from cartograph.llm import mixing

SCHEMA = "doc_id long, text string, source string, shards string"


def expected_targets(sizes):
    """Water-filling step by step, in plain Python."""
    weights = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = [s for s in sizes if s not in capped]
        unit = left / sum(weights[s] for s in free) if free else 0
        over = {s for s in free if weights[s] * unit > 3 * sizes[s]}
        if not over:
            return {s: 3.0 * sizes[s] if s in capped else weights[s] * unit for s in sizes}
        capped |= over


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: a source at its cap, one with a single document, an empty one and rows without a source."""
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(1, 60)), f"s{i % 5}", "x") for i in range(3000)]
    rows += [(5000 + i, "a b c", "tiny", None) for i in range(7)] + [(6000, "one two", "single", None), (6001, None, "empty", None), (6002, "", "empty", None)]
    rows += [(7000 + i, "no source here", None, None) for i in range(20)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_caps_and_closeness(docs):
    sized = mixing.document_sizes(docs)
    plan = mixing.plan_mix(sized, 64).join(sized.select("key", "source"), "key").collect()
    sizes, taken = {}, {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * len(r.shards)
        assert len(r.shards) <= 3
    wanted = expected_targets(sizes)
    assert len(plan) == docs.count() and wanted["tiny"] == 63.0 and wanted["empty"] == 0
    for r in plan:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= max(0.01 * target, 30), source


def test_shards_share_every_source_and_reruns_agree(docs):
    first, second = (mixing.mix(docs, shards=8) for _ in range(2))
    assert first.columns == docs.columns and first.rdd.getNumPartitions() == 8
    assert first.collect() == second.collect()
    parts = first.select("source").rdd.glom().map(lambda rows: sum(r.source == "s2" for r in rows)).collect()
    assert min(parts) > 0.5 * sum(parts) / 8


def test_quotas_add_up_exactly():
    quotas = np.array([1000, 0, 3, 250])
    split = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert split.shape == (4, 7) and (split.sum(axis=1) == quotas).all() and np.ptp(split.sum(axis=0)) <= 3


def test_empty_table_and_growing_shards(spark, docs, monkeypatch):
    assert mixing.mix(docs.limit(0)).count() == 0
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    assert mixing.shard_count(mixing.document_sizes(docs)) > 100
