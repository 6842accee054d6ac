"""SimHash near-duplicates: fingerprints of word shingles, linked by BK-tree search.

Two fingerprints that differ in at most r bits agree in one of r + 1 bit
ranges, so each range value names a shard, and every shard is searched with a
BK-tree of its own. A shard too large for one task is cut into parts, and each
pair of parts is searched apart. Tasks return spanning links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.bktree import Forest
from cartograph.llm.components import smallest_reachable
from cartograph.llm.rows import row_key
from cartograph.session import materialize
from cartograph.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints of one shard that a task takes from each side, and rows a task gets in all.
SHARD_PART = 20_000
TASK_ROWS = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    of fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in spans])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 16384):
        counts += np.unpackbits(hashes[at : at + 16384], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of each row, the 64 bits as a signed long; a binary column `key` is passed on."""
    key = ["key"] if "key" in docs.columns else []

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(bits.view(np.int64)), *map(batch.column, key)], ["doc_id", "bits", *key])

    return docs.select("doc_id", "text", *key).mapInArrow(compute, "doc_id long, bits long" + ", key binary" * len(key))


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints (`bits`, no two equal) within `max_bits` of each other."""
    width = -(-64 // (max_bits + 1))
    ranges = [F.struct(F.lit(i).alias("i"), F.expr(f"shiftrightunsigned(bits, {i * width}) & {(1 << width) - 1}L").alias("v")) for i in range(max_bits + 1)]
    members = distinct.select("bits", F.explode(F.array(*ranges)).alias("shard"))
    size = members.groupBy("shard").count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / SHARD_PART))
    members = members.join(size, "shard").withColumn("part", F.expr("pmod(xxhash64(bits), parts)"))
    # Every two parts of a shard meet in one search, as does each part with itself.
    other = F.explode(F.expr("sequence(0L, parts - 1)"))
    searches = members.select("bits", "shard", "part", other.alias("other")).select(
        "bits",
        F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other")).alias("search"),
        (F.col("part") <= F.col("other")).alias("in_tree"),
        (F.col("part") >= F.col("other")).alias("is_query"),
    )
    tasks = max(1, distinct.count() * (max_bits + 1) // TASK_ROWS)

    def link(table: pa.Table) -> pa.Table:
        bits, search = (table.column(c).to_numpy() for c in ("bits", "search"))
        in_tree, is_query = (np.flatnonzero(table.column(c).to_numpy()) for c in ("in_tree", "is_query"))
        root = np.arange(len(bits))
        fingerprint = bits.view(np.uint64)
        if len(in_tree) and len(is_query):
            forest = Forest(search[in_tree], fingerprint[in_tree])
            for query, member in forest.within(search[is_query], fingerprint[is_query], max_bits):
                _join(root, is_query[query], in_tree[member])
        top = _tops(root)
        moved = np.flatnonzero(top != np.arange(len(bits)))
        return pa.table({"a": bits[moved], "b": bits[top[moved]]})

    by_task = searches.withColumn("task", F.expr(f"pmod(search, {tasks}L)"))
    return by_task.groupBy("task").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row.

    component_id is the smallest doc_id that links reach, the row's own
    included. Null texts count as empty, repeated ids each keep their row, and
    rows without an id lend none to their component. Other columns play no part.
    """
    stored = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(stored.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = smallest_reachable(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    component = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = rooted.join(component, "root").select("bits", "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return stored.join(by_fingerprint, "bits").select("doc_id", digits, "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id.

    Rows without an id come last in their group. Different texts that share an
    id are different documents.
    """
    key = row_key("doc_id", "text")
    stored = materialize(fingerprints(docs.select("doc_id", "text", key.alias("key"))), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    distinct = materialize(stored.groupBy("bits").agg(first.alias("first")), "distinct-fingerprints")
    roots = smallest_reachable(linked_fingerprints(distinct)).withColumnRenamed("node", "bits")
    groups = distinct.join(roots, "bits", "left").groupBy(F.coalesce("root", "bits")).agg(F.min("first").alias("first"))
    kept = groups.select(F.col("first.key").alias("_key"))
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of a[i] and b[i]; `root` points every item towards the top of its set."""
    while len(a):
        top = _tops(root)
        a, b = top[a], top[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))


def _tops(root: np.ndarray) -> np.ndarray:
    while True:
        above = root[root]
        if (above == root).all():
            return root
        root[:] = above
