"""Exact top-k inner-product search with a bit-sliced index.

The quantized components of a block of vectors are stored as bitmaps: slice j
of an attribute holds bit j of that attribute for every vector. A query adds
the slices of all attributes, weighted by its own components, with bitmap
adders; the sums come out as slices too. The best rows are then chosen from the
most significant slice downward, and rows that tie at the boundary by their id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.session import materialize
from cartograph.sources.tables import read_table

# Vectors of one index block and queries that a task answers on it.
BLOCK_ROWS = 32_768
CHUNK_QUERIES = 512


class SlicedBlock:
    """Bitmaps of the components of one block; rows are in order of their id."""

    def __init__(self, values: np.ndarray):
        self.rows, self.low = len(values), int(values.min())
        raised = (values - self.low).astype(np.uint64)
        self.bits = max(int(raised.max()).bit_length(), 1)
        pad = -len(values) % 64
        slices = [_bitmap(np.pad((raised >> np.uint64(j)) & np.uint64(1), ((0, pad), (0, 0))).T) for j in range(self.bits)]
        plain = np.stack(slices, axis=1)  # attribute, slice, words
        self.slices = np.stack([plain, ~plain])  # a negative weight adds the complement
        self.all_rows = _bitmap(np.pad(np.ones(len(values), np.uint8), (0, pad))[None])[0]

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of the inner products of all rows, least significant first, and what to add to them."""
        weight, negative = np.abs(query), (query < 0).astype(np.int64)
        levels: list[list[np.ndarray]] = [[] for _ in range(self.bits + int(weight.max()).bit_length() + len(query).bit_length() + 1)]
        for i in range(int(weight.max()).bit_length()):
            chosen = np.flatnonzero(weight >> i & 1)
            for j in range(self.bits):
                levels[i + j].append(self.slices[negative[chosen], chosen, j])
        sums = []
        for level, terms in enumerate(levels):
            rows = np.concatenate(terms) if terms else np.zeros((0, len(self.all_rows)), np.uint64)
            while len(rows) > 1:  # full adders turn three bitmaps into a sum and a carry
                n = len(rows) // 3
                if n:
                    a, b, c = rows[:n], rows[n : 2 * n], rows[2 * n : 3 * n]
                    half, carry = a ^ b, a & b
                    carry |= half & c
                    half ^= c
                    rows = np.concatenate([half, rows[3 * n :]]) if len(rows) > 3 * n else half
                else:
                    carry, rows = rows[:1] & rows[1:], rows[:1] ^ rows[1:]
                levels[level + 1].append(carry)
            sums.append(rows[0] if len(rows) else np.zeros_like(self.all_rows))
        top = (1 << self.bits) - 1
        return sums, self.low * int(query.sum()) - top * int(weight[query < 0].sum())

    def top(self, query: np.ndarray, k: int, leave_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, score) of the k best rows, ties to the smaller row; `leave_out` lists rows that take no part."""
        slices, offset = self.scores(query)
        open_, best = self.all_rows.copy(), np.zeros_like(self.all_rows)
        for row in leave_out:
            open_[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        wanted = k
        for bits in reversed(slices):
            ones = open_ & bits
            n = int(np.bitwise_count(ones).sum())
            if n > wanted:
                open_ = ones
            else:
                best, open_, wanted = best | ones, open_ & ~bits, wanted - n
            if not wanted:
                break
        rows = np.sort(np.concatenate([_rows(best), _rows(open_)[:wanted]]))
        scores = np.full(len(rows), offset, np.int64)
        for level, bits in enumerate(slices):
            scores += (bits[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << level
        return rows, scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k rows of highest inner product.

    Both tables hold (vec_id, values array<long>). Rows with the query's own id
    aren't its candidates, nor are vectors of another length. Repeated rows of
    one id are a single vector. Every block of vectors meets every chunk of
    queries in a task of its own, so no task grows with the data.
    """
    vectors, queries = vectors.distinct(), queries.distinct()
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    chunks = -(-queries.count() // CHUNK_QUERIES) or 1
    numbered = lambda df, name, n: df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
    vectors = numbered(vectors, "block", blocks).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    queries = numbered(queries, "chunk", chunks).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        lengths = np.array([len(v) for v in candidates.column("values")], np.int64)
        asked_values = [np.array(v.as_py(), np.int64) for v in asked.column("values")]
        for length in {len(q) for q in asked_values} & set(lengths.tolist()) - {0}:
            part = candidates.filter(pa.array(lengths == length)).sort_by("vec_id")
            ids = part.column("vec_id").to_numpy()
            values = part.column("values").combine_chunks().flatten().to_numpy().reshape(-1, length)
            block = SlicedBlock(values)
            for query_id, query in zip(asked.column("vec_id").to_pylist(), asked_values, strict=True):
                if len(query) == length:
                    own = np.arange(np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, side="right"))
                    rows, scores = block.top(query, k, own)
                    found.append((np.full(len(rows), query_id), ids[rows], scores))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    by_pair = queries.groupBy("block", "chunk")
    best = vectors.groupBy("block", "chunk").cogroup(by_pair).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, values): components as floor(scale * x). Null vectors and those with null or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", values.alias("values"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of each one whose id is divisible by 20."""
    vectors = materialize(quantized(read_table(spark, root, "embeddings")), "quantized-vectors")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """Pack rows of 0 and 1, a multiple of 64 long, into 64-bit words."""
    return np.packbits(np.ascontiguousarray(bits, np.uint8), axis=-1, bitorder="little").view("<u8")


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
