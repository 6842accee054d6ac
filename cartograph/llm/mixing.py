"""Mix sources to target weights with a splitting tree over exact block quotas.

Every source's documents fall into blocks by a hash. The mix takes whole blocks
of each source, as often as its target asks. A tree splits the number of blocks
per source among the output shards: at each fork a multivariate hypergeometric
draw decides how many blocks of every source go left, so each shard holds its
share of every source by chance as an overall shuffle would give it, and all
quotas add up exactly. A source's permuted blocks are then dealt by quota, and
each shard is shuffled for itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.llm.rows import row_key
from cartograph.session import materialize
from cartograph.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 20
# A mix has a shard per so many words, 64 at least, and each source falls into four blocks per shard, 1024 at least.
SHARD_WORDS = 50_000_000
MIN_SHARDS = 64
MIN_BLOCKS = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Targets by weight that add up to all sizes, none above `max_repeats` times its own size.

    What a capped source can't take is shared by weight among the others
    until no target is above its cap.
    """
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        capped = [i for i in open_ if weights[i] * unit > max_repeats * sizes[i]]
        for i in capped or open_:
            targets[i] = float(max_repeats * sizes[i]) if capped else weights[i] * unit
        if not capped:
            break
        left -= sum(targets[i] for i in capped)
        open_ = [i for i in open_ if i not in set(capped)]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (row) in each shard (column): recursive halving with hypergeometric draws."""
    if shards == 1:
        return quotas[:, None]
    left_shards = shards // 2
    taken, wanted = np.zeros_like(quotas), round(quotas.sum() * left_shards / shards)
    remaining = quotas.sum()
    for i, quota in enumerate(quotas):  # one source after the other: each draw given those before it
        remaining -= quota
        taken[i] = rng.hypergeometric(quota, remaining, wanted) if quota and wanted else 0
        wanted -= taken[i]
    return np.hstack([split_quotas(taken, left_shards, rng), split_quotas(quotas - taken, shards - left_shards, rng)])


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, key) of each row; `key` stands for its id, source and text."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key("doc_id", "source", "text").alias("key"))
    return materialize(sizes, "document-sizes")


def shard_count(sized: DataFrame) -> int:
    """Shards for a mix as large as all documents together."""
    words = sized.agg(F.sum("size")).first()[0] or 0
    return max(MIN_SHARDS, -(-words // SHARD_WORDS))


def plan_mix(sized: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Per row of `document_sizes`: its key, its size, its source's size and target, and the shards that take a copy.

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn.
    Only one row per source reaches the driver. Null texts have size 0; rows
    of equal `key`, that is id, source and text, are taken alike. An empty
    table gives an empty plan.
    """
    spark, n_blocks, place = sized.sparkSession, max(MIN_BLOCKS, 4 * shards), F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("key")))
    sized = sized.withColumn("place", F.shiftrightunsigned(place, 10)).withColumn("block", F.pmod(place, F.lit(n_blocks)).cast("int"))

    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    totals = sorted(blocks.groupBy("source").agg(F.sum("block_size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    targets = share_out(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))])
    source_rows = [(r[0], s, t, int(t // s) if s else 0, float(t % s) if s else 0.0) for r, s, t in zip(totals, sizes, targets, strict=True)]
    sources = spark.createDataFrame(source_rows, "source string, source_size long, target double, repeats int, rest double")

    # Beyond the full repeats, permuted blocks fill the rest of the target; the last one gives the documents that fit.
    # A source has at most n_blocks blocks, so these windows stay small.
    by_place = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), "block"), "block")
    before = F.coalesce(F.sum("block_size").over(by_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = _join_sources(blocks, sources).withColumn("room", F.col("rest") - before)
    blocks = blocks.withColumn("copies", F.col("repeats") + (F.col("room") > 0).cast("int")).withColumn("first", F.sum("copies").over(by_place) - F.col("copies"))

    quotas = {r[0]: r[1] for r in blocks.groupBy("source").agg(F.sum("copies")).collect()}
    split = split_quotas(np.array([quotas[r[0]] for r in totals], np.int64), shards, np.random.default_rng(seed)) if totals else np.zeros((0, shards), np.int64)
    # Deal each source's quotas in an order drawn anew, so that its neighbouring blocks and copies part.
    dealt = [(r[0], np.random.default_rng([seed, i]).permutation(np.repeat(np.arange(shards), split[i])).tolist()) for i, r in enumerate(totals)]
    dealt = spark.createDataFrame(dealt, "source string, dealt array<int>")
    blocks = _join_sources(blocks, dealt).withColumn("block_shards", F.slice("dealt", F.col("first").cast("int") + 1, F.col("copies")))
    blocks = blocks.select("source", "block", "block_size", "room", "source_size", "target", "repeats", "block_shards")

    rows = sized.alias("d").join(blocks.alias("b"), F.expr("d.source <=> b.source AND d.block = b.block")).select("d.*", *[f"b.{c}" for c in blocks.columns[2:]])
    in_block = Window.partitionBy("source", "block").orderBy("place", "doc_id", "size", "key")
    fits = F.sum("size").over(in_block.rangeBetween(Window.unboundedPreceding, Window.currentRow)) <= F.col("room")
    copies = F.when((F.col("room") > 0) & ~fits, F.col("repeats")).otherwise(F.size("block_shards"))
    plan = rows.withColumn("shards", F.slice("block_shards", F.lit(1), copies))

    # Words still missing in a source: one more copy of the document that comes nearest to them.
    missing = plan.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.size("shards"))).alias("missing"))
    off = F.abs(F.col("size") - F.col("missing"))
    spare = _join_sources(plan.where("size(shards) = repeats"), missing).where(off < F.col("missing"))
    extra = spare.groupBy("source").agg(F.min_by("key", F.struct(off, "doc_id", "key")).alias("_extra"))
    plan = _join_sources(plan, extra, "left")
    one_more = F.array(F.pmod(F.col("place"), F.lit(shards)).cast("int"))
    added = F.col("key").eqNullSafe(F.col("_extra")) & (F.size("shards") == F.col("repeats"))
    return plan.select("key", "doc_id", "size", "source_size", "target", F.when(added, F.concat("shards", one_more)).otherwise(F.col("shards")).alias("shards"))


def mix(docs: DataFrame, shards: int | None = None, seed: int = SEED) -> DataFrame:
    """The mixed documents, a row for each copy taken, partitioned by shard and shuffled within it."""
    sized = document_sizes(docs)
    shards = shards or shard_count(sized)
    plan = plan_mix(sized, shards, seed).select(F.col("key").alias("_key"), F.col("shards").alias("_shards")).distinct()
    copies = docs.withColumn("_key", row_key("doc_id", "source", "text")).join(plan, "_key").select(*docs.columns, "_key", F.posexplode("_shards").alias("_copy", "_shard"))
    place = F.xxhash64(F.lit(seed + 2), F.coalesce("doc_id", F.xxhash64("_key")), "_copy")
    return copies.repartitionById(shards, F.col("_shard")).sortWithinPartitions("_shard", place).select(docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    sized = document_sizes(read_table(spark, root, "documents"))
    plan = plan_mix(sized, shard_count(sized))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def _join_sources(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    right = by_source.withColumnRenamed("source", "_source")
    return rows.join(right, F.expr("source <=> _source"), how).drop("_source")
