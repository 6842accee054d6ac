import numpy as np

from cartograph.llm import simhash
from cartograph.llm.bktree import Forest
from cartograph.llm.components import smallest_reachable

SCHEMA = "doc_id long, text string, component_id string"


def test_forest_finds_every_pair_within_the_radius():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = base[rng.integers(0, 40, 400)] ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64))
    values = np.unique(np.concatenate([base, near]))
    group = np.arange(len(values)) % 3
    found = {(q, m) for a, b in Forest(group, values).within(group, values, 3) for q, m in zip(a.tolist(), b.tolist(), strict=True)}
    expected = {(q, m) for q in range(len(values)) for m in range(len(values)) if group[q] == group[m] and int(values[q] ^ values[m]).bit_count() <= 3}
    assert found == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(50, 90)] + [(7, 7)]
    roots = dict(map(tuple, smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert roots == {i: 10 for i in range(10, 41)} | {i: 5 for i in [5, *range(50, 90)]}


def test_groups_equal_brute_force_whatever_the_size_of_a_part(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_PART", 3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words[:i] + ["new"] + words[i:]) for i in range(0, 300, 12)]
    texts += ["", None, " \n", "one", "ONE", "one two", "É é", *texts[:3]]
    docs = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = simhash.near_duplicates(docs).collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert bits == {100 - i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    component = {i: i for i in bits}
    for _ in bits:
        component = {i: min(component[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
    assert {r.doc_id: r.component_id for r in rows} == component


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d", "p"), (1, "a b c d", "q"), (1, "a b c d", "q"), (2, None, None), (None, "z", "z")], SCHEMA)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, None} and kept.count() == 3
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
