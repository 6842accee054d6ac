"""Membership sketches (Bloom filters) stored as rows of 64-bit words.

A sketch is built with a distributed `bit_or` aggregate per (column, word), so
sketches of different partitions or runs merge by OR when their sizes agree.
Probing is an equi-join of probe bit positions with the stored words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FALSE_POSITIVE_RATE = 0.01
WORD_BITS = 64
SKETCH_SCHEMA = "dataset string, column_name string, num_bits bigint, num_hashes int, word_index bigint, bits bigint"


def num_bits(n: int, p: float = FALSE_POSITIVE_RATE) -> int:
    """Bits for n members at false-positive rate p, rounded up to whole words."""
    m = max(WORD_BITS, math.ceil(-max(n, 1) * math.log(p) / (math.log(2) ** 2)))
    return int(math.ceil(m / WORD_BITS) * WORD_BITS)


def num_hashes(p: float = FALSE_POSITIVE_RATE) -> int:
    return max(1, round(-math.log(p) / math.log(2)))


def _bits_expr(n: Column, p: float) -> Column:
    m = F.ceil(F.greatest(n, F.lit(1)).cast("double") * F.lit(-math.log(p) / (math.log(2) ** 2)))
    return (F.ceil(F.greatest(m, F.lit(WORD_BITS)) / WORD_BITS) * WORD_BITS).cast("bigint")


def value_hashes(value: Column) -> tuple[Column, Column]:
    return F.xxhash64(value), F.xxhash64(F.lit("sketch-second-hash"), value)


def hashes(value: Column, m: Column) -> tuple[Column, Column]:
    """The first bit position of a value in an m-bit sketch, and the step to the next ones."""
    a, b = value_hashes(value)
    return F.pmod(a, m), F.pmod(b, m - 1) + 1


def bit_positions(value: Column, m: Column, k: Column) -> Column:
    """Array of the k bit positions of a value in an m-bit sketch (double hashing)."""
    h1, h2 = hashes(value, m)
    return F.transform(F.sequence(F.lit(0), k - 1), lambda i: F.pmod(h1 + i.cast("bigint") * h2, m))


def _hashed(sets: DataFrame) -> DataFrame:
    return sets.select("dataset", "column_name", *[h.alias(name) for h, name in zip(value_hashes(F.col("value")), ("a", "b"), strict=True)])


def set_sizes(sets: DataFrame) -> DataFrame:
    """How many different values each column of `sets` has: dataset, column_name, n.

    Values are told apart by their two hashes of 64 bits, which is all that a sketch keeps of them.
    """
    return _hashed(sets).distinct().groupBy("dataset", "column_name").agg(F.count(F.lit(1)).alias("n"))


def build_sketches(sets: DataFrame, p: float = FALSE_POSITIVE_RATE, sizes: DataFrame | None = None) -> DataFrame:
    """Sketch every column of `sets` (dataset, column_name, value; a value that comes again counts once).

    Output: dataset, column_name, num_bits, num_hashes, word_index, bits.
    `sizes` are the `set_sizes` of the columns where they are known already.
    """
    column = ["dataset", "column_name"]
    hashed = _hashed(sets)
    sizes = set_sizes(sets) if sizes is None else sizes
    # One row per column: bounded by the schema, so it is safe to number and to broadcast.
    sized = sizes.select(
        *column, _bits_expr(F.col("n"), p).alias("num_bits"), F.lit(num_hashes(p)).alias("num_hashes"),
        F.row_number().over(Window.orderBy(*column)).alias("number"),
    )
    m = F.col("num_bits")
    # A value that comes again sets the same bits, so the rows needn't be brought together first.
    placed = hashed.join(F.broadcast(sized), column).select("number", "num_bits", F.pmod("a", m).alias("h1"), (F.pmod("b", m - 1) + 1).alias("h2"))
    steps = F.array(*[F.lit(i).cast("bigint") for i in range(num_hashes(p))])
    positioned = placed.select("*", F.explode(steps).alias("step")).select("number", F.pmod(F.col("h1") + F.col("step") * F.col("h2"), m).alias("pos"))
    words = positioned.groupBy("number", F.shiftright("pos", 6).alias("word_index")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("pos") % WORD_BITS).cast("int"))).alias("bits")
    )
    return words.join(F.broadcast(sized), "number").select(*[c.split()[0] for c in SKETCH_SCHEMA.split(", ")])


def sketch_shapes(sketches: DataFrame) -> DataFrame:
    return sketches.select("dataset", "column_name", "num_bits", "num_hashes").distinct()


def probe(values: DataFrame, sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count, per (probe column A, sketched column B) pair, A's values that B's sketch reports present.

    values: dataset, column_name, value (distinct per column).
    pairs: dataset_a, col_a, dataset_b, col_b.
    Output: dataset_a, col_a, dataset_b, col_b, found.
    """
    shapes = sketch_shapes(sketches).withColumnRenamed("dataset", "dataset_b").withColumnRenamed("column_name", "col_b")
    targets = pairs.join(shapes, ["dataset_b", "col_b"])
    probes = values.select(F.col("dataset").alias("dataset_a"), F.col("column_name").alias("col_a"), "value").join(
        F.broadcast(targets), ["dataset_a", "col_a"]
    )
    positions = probes.select(
        "dataset_a", "col_a", "dataset_b", "col_b", "value",
        F.explode(bit_positions(F.col("value"), F.col("num_bits"), F.col("num_hashes"))).alias("pos"),
    ).select(
        "dataset_a", "col_a", "dataset_b", "col_b", "value",
        (F.col("pos") / WORD_BITS).cast("bigint").alias("word_index"),
        (F.col("pos") % WORD_BITS).cast("int").alias("bit"),
    )
    words = sketches.select(F.col("dataset").alias("dataset_b"), F.col("column_name").alias("col_b"), "word_index", "bits")
    hit = positions.join(words, ["dataset_b", "col_b", "word_index"], "left").select(
        "dataset_a", "col_a", "dataset_b", "col_b", "value",
        F.coalesce(F.call_function("shiftright", F.col("bits"), F.col("bit")).bitwiseAND(F.lit(1)) == 1, F.lit(False)).alias("set"),
    )
    per_value = hit.groupBy("dataset_a", "col_a", "dataset_b", "col_b", "value").agg(F.bool_and("set").alias("present"))
    found = per_value.groupBy("dataset_a", "col_a", "dataset_b", "col_b").agg(F.count_if("present").alias("found"))
    return pairs.join(found, ["dataset_a", "col_a", "dataset_b", "col_b"], "left").select(
        "dataset_a", "col_a", "dataset_b", "col_b", F.coalesce("found", F.lit(0).cast("bigint")).alias("found")
    )
