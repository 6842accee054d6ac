"""Prepare a training corpus: from raw documents to stored token ids.

Each stage takes (spark, docs, root), where `root` is the folder of the tables,
and returns a DataFrame. Its result is stored before the next stage reads it,
so a lost executor never costs more than the stage under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartograph.llm.decontamination import drop_contaminated
from cartograph.llm.mixing import mix
from cartograph.llm.quality import keep_good
from cartograph.llm.simhash import keep_one_per_group
from cartograph.llm.token_store import tokenize_corpus
from cartograph.session import materialize
from cartograph.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, root, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source by its weight; a document taken more than once has as many rows."""
    return mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Store the token ids in the order of the mix; return where each document's ids lie."""
    return tokenize_corpus(spark, docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
