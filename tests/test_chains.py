import random

from cartograph.operators.chains import dataset_links, reachable


def test_links_need_a_key_and_most_values(spark):
    """Made-up datasets: a key in mixed case, columns that cite it, one too rarely, and a key with an empty line."""
    tables = {
        "codes": {"code": ["A", "b", "c"], "name": ["x", "x", None]},
        "cites": {"ref": ["a", "a", "B", "z"]},
        "half": {"ref": ["a", "q"]},
        "holes": {"code": ["m", ""]},
        "wants holes": {"ref": ["m", "m"]},
    }
    cells = [(d, c, i, v) for d, columns in tables.items() for c, values in columns.items() for i, v in enumerate(values)]
    links = dataset_links(spark.createDataFrame(cells, "dataset string, column_name string, row_no int, value string"))
    assert sorted(map(tuple, links.collect())) == [("cites", "codes"), ("codes", "cites")]


def test_shortest_chains(spark):
    rng = random.Random(7)
    pairs = {(a, b) for a, b in ((f"d{rng.randint(0, 30):02d}", f"d{rng.randint(0, 30):02d}") for _ in range(32)) if a != b}
    pairs |= {(b, a) for a, b in pairs}
    expected, newest, hops = {"d00": (0, None)}, ["d00"], 0
    while newest:
        hops += 1
        found = {}
        for a in sorted(newest):
            for x, b in pairs:
                if x == a and b not in expected:
                    found.setdefault(b, (hops, a))
        expected |= found
        newest = list(found)
    links = spark.createDataFrame(sorted(pairs), "dataset string, other string")
    assert {r.dataset: (r.hops, r.via) for r in reachable(links, "d00").collect()} == expected
    assert [tuple(r) for r in reachable(links, "alone").collect()] == [("alone", 0, None)]
