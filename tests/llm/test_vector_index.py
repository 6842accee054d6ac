import numpy as np

from cartograph.llm import vector_index as V

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_search_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(V, "BLOCK_ROWS", 70)
    monkeypatch.setattr(V, "CHUNK_QUERIES", 7)
    rng = np.random.default_rng(2)
    vectors = {i * 3: rng.normal(0, 0.2, 9).astype(np.float32) for i in range(300)}
    for i in range(0, 300, 2):
        vectors[i * 3] = vectors[0]  # half of all rows tie
    odd = [(1, None, ""), (2, [None] * 9, ""), (4, [float("nan")] * 9, ""), (5, [float("inf")] * 9, ""), (7, [0.5], "")]
    rows = [(i, v.tolist(), None) for i, v in vectors.items()]
    table = V.quantized(spark.createDataFrame(rows + rows[:5] + odd, SCHEMA))
    found = V.nearest(table, table.where("vec_id % 5 = 0"), 20).collect()
    whole = {i: np.floor(64 * v.astype(float)).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in whole:
        if q % 5 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
            expected |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_few_and_no_rows(spark):
    table = V.quantized(spark.createDataFrame([(0, [0.0, 0.0], ""), (1, [-1.0, 2.0], "")], SCHEMA))
    assert sorted(map(tuple, V.nearest(table, table, 20).collect())) == [(0, 1, 1, 0), (1, 1, 0, 0)]
    assert V.nearest(table.limit(0), table.limit(0), 20).count() == 0
