"""The relationship graph: datasets are groups, columns are nodes, edges are links.

Graph tables have one row per dataset, column or edge of the collection, so
their size follows the schema, not the data. Numbering uses a global
`row_number`, which is a single-partition window over that metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALL = "all"


def graph_filter(edges: DataFrame, dataset: str = ALL, relationship: str = ALL) -> DataFrame:
    """Edges touching `dataset` (either end) of type `relationship`; "all" turns a filter off."""
    out = edges
    if dataset != ALL:
        out = out.where((F.col("dataset1") == dataset) | (F.col("dataset2") == dataset))
    if relationship != ALL:
        out = out.where(F.col("relationship") == relationship)
    return out


def graph_groups(edges: DataFrame) -> DataFrame:
    """Distinct datasets at either end of an edge, numbered from 0 by name."""
    names = edges.select(F.col("dataset1").alias("dataset")).union(edges.select(F.col("dataset2").alias("dataset"))).distinct()
    return names.select((F.row_number().over(Window.orderBy("dataset")) - 1).cast("bigint").alias("group_id"), "dataset")


def graph_nodes(edges: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Distinct (dataset, column) endpoints numbered from 0, each with its dataset's group."""
    groups = graph_groups(edges) if groups is None else groups
    ends = (
        edges.select(F.col("dataset1").alias("dataset"), F.col("col1").alias("column_name"))
        .union(edges.select(F.col("dataset2").alias("dataset"), F.col("col2").alias("column_name")))
        .distinct()
    )
    numbered = ends.select(
        (F.row_number().over(Window.orderBy("dataset", "column_name")) - 1).cast("bigint").alias("node_id"),
        "dataset",
        "column_name",
    )
    return numbered.join(F.broadcast(groups), "dataset").select("node_id", "dataset", "column_name", "group_id")


def graph_links(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Every edge as (source node, target node, type, 10 x value), endpoints looked up by dataset and column."""
    nodes = graph_nodes(edges) if nodes is None else nodes
    src = nodes.select(F.col("dataset").alias("dataset1"), F.col("column_name").alias("col1"), F.col("node_id").alias("source"))
    dst = nodes.select(F.col("dataset").alias("dataset2"), F.col("column_name").alias("col2"), F.col("node_id").alias("target"))
    return (
        edges.join(src, ["dataset1", "col1"])
        .join(dst, ["dataset2", "col2"])
        .select("source", "target", F.col("relationship").alias("type"), (F.col("value") * 10).alias("value"))
    )


GROUP_TYPE = "struct<id:bigint,name:string>"
NODE_TYPE = "struct<id:bigint,dataset:string,name:string,group:bigint>"
LINK_TYPE = "struct<source:bigint,target:bigint,type:string,value:double>"


def serve_graph(edges: DataFrame, dataset: str = ALL, relationship: str = ALL) -> DataFrame:
    """One row: numbered groups, nodes and weighted links of the filtered edges, each sorted by id.

    The three parts are tagged rows of one union, gathered by a single global aggregate.
    """
    kept = graph_filter(edges, dataset, relationship)
    groups = graph_groups(kept)
    nodes = graph_nodes(kept, groups)
    links = graph_links(kept, nodes)
    none = {k: F.lit(None).cast(t) for k, t in (("g", GROUP_TYPE), ("n", NODE_TYPE), ("l", LINK_TYPE))}
    parts = (
        groups.select(F.struct(F.col("group_id").alias("id"), F.col("dataset").alias("name")).alias("g"), none["n"].alias("n"), none["l"].alias("l"))
        .unionByName(
            nodes.select(
                none["g"].alias("g"),
                F.struct(F.col("node_id").alias("id"), "dataset", F.col("column_name").alias("name"), F.col("group_id").alias("group")).alias("n"),
                none["l"].alias("l"),
            )
        )
        .unionByName(links.select(none["g"].alias("g"), none["n"].alias("n"), F.struct("source", "target", "type", "value").alias("l")))
    )
    return parts.agg(
        F.sort_array(F.collect_list("g")).alias("groups"),
        F.sort_array(F.collect_list("n")).alias("nodes"),
        F.sort_array(F.collect_list("l")).alias("links"),
    )


def graph_document(edges: DataFrame) -> DataFrame:
    """The whole graph as one JSON document {groups: [{name}], nodes: [{dataset, name, group}], links: [...]}."""
    served = serve_graph(edges)
    doc = F.struct(
        F.transform("groups", lambda g: F.struct(g["name"].alias("name"))).alias("groups"),
        F.transform("nodes", lambda n: F.struct(n["dataset"].alias("dataset"), n["name"].alias("name"), n["group"].alias("group"))).alias("nodes"),
        F.col("links").alias("links"),
    )
    return served.select(F.to_json(doc).alias("document"))
