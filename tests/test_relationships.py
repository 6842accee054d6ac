from pyspark.sql import functions as F

from cartograph.operators import graph as G
from cartograph.operators import relationships as R
from cartograph.operators import sketches as S
from cartograph.plans import collection as C


def _edges(spark, left, right):
    tables = {
        "a": spark.createDataFrame([(v,) for v in left * 20], "code string"),
        "b": spark.createDataFrame([(v,) for v in right * 20], "code string"),
    }
    pc = C.profile(tables)
    overlap, edges = C.relationship_edges(pc.profile, pc.value_counts)
    return overlap.collect(), edges.collect()


def test_overlap_boundary(spark):
    overlap, edges = _edges(spark, ["a", "b"], ["a", "c"])
    assert overlap[0]["score"] == 0.5 and not edges
    overlap, edges = _edges(spark, ["a", "b"], ["A", "B", "c"])
    assert overlap[0]["score"] == 1.0 and len(edges) == 1 and edges[0]["relationship"] == "join"


def test_constant_column_gives_no_correlation(spark):
    rows = [(float(i), 2.0 * i + 1, 5.0, None if i % 4 == 0 else float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "x double, y double, c double, gaps double")
    matrix = R.correlation_matrix({"t": df}, {"t": ["x", "y", "c", "gaps"]})
    r = {(m["col1"], m["col2"]): m["r"] for m in matrix.collect()}
    assert r[("x", "c")] is None and abs(r[("x", "y")] - 1.0) < 1e-9
    edges = R.correlation_edges(matrix).collect()
    assert [(e["col1"], e["col2"]) for e in edges if e["col2"] == "y"] == [("x", "y")]


def test_sketch_has_no_false_negatives(spark):
    members = spark.createDataFrame([("t", "c", f"m{i}") for i in range(5000)], "dataset string, column_name string, value string")
    sketch = S.build_sketches(members)
    probes = spark.createDataFrame(
        [("p", "members", f"m{i}") for i in range(5000)] + [("p", "others", f"x{i}") for i in range(20000)],
        "dataset string, column_name string, value string",
    )
    pairs = spark.createDataFrame([("p", "members", "t", "c"), ("p", "others", "t", "c")], "dataset_a string, col_a string, dataset_b string, col_b string")
    found = {r["col_a"]: r["found"] for r in S.probe(probes, sketch, pairs).collect()}
    assert found["members"] == 5000
    assert found["others"] <= 0.02 * 20000


def test_graph_keeps_same_named_columns_apart(spark):
    edges = spark.createDataFrame(
        [("a", "city", "b", "city", "join", 1.0, True, 0.5)], R.EDGE_SCHEMA
    )
    nodes = G.graph_nodes(edges).collect()
    links = G.graph_links(edges).collect()
    assert len(nodes) == 2
    assert links[0]["source"] != links[0]["target"] and links[0]["value"] == 10.0
    served = G.serve_graph(edges, "a", G.ALL).collect()[0]
    assert [g["name"] for g in served["groups"]] == ["a", "b"]
    assert G.serve_graph(edges.where(F.lit(False))).collect()[0]["links"] == []
