"""Pearson's r for very many pairs at once: of the columns of a wide table, and of the series of many datasets.

Both multiply matrices instead of naming each pair in a query. A wide table is
reduced to sums of products per partition, cut into blocks of columns and added
up in a tree. Series, each as long as there are days, are dealt into blocks, and
every two blocks are compared in a task of their own, a tile of series at a time.
A series is sent once per block, so there is a fixed number of blocks, and more
only where a task would hold too many series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a block, and partial sums added up at a time.
BLOCK_COLUMNS = 256
FAN_IN = 64
# Series multiplied at a time, blocks of series, and the most series of a block.
BLOCK_SERIES = 1000
SERIES_BLOCKS = 12
MOST_SERIES = 50_000
# A variance below this share of the mean square is rounding: the values are constant.
CONSTANT = 1e-12

_PARTIAL = "first int, second int, lane long, sums binary"


def wide_correlations(table: DataFrame) -> DataFrame:
    """(i, j, r) for every two columns i < j, by position, of a table of doubles without nulls.

    One pass finds a value near each column's mean, so that products stay exact
    enough; another adds up products. r is null for a constant column.
    """
    columns = table.columns
    near = table.agg(*[F.avg(F.col(c)) for c in columns]).first()
    shift = np.array([x or 0.0 for x in near])
    stops = list(range(0, len(columns), BLOCK_COLUMNS))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sums = np.zeros((len(shift) + 1, len(shift) + 1))
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - shift
            rows = np.column_stack([rows, np.ones(len(rows))])  # products with 1 are sums, and the number of rows
            sums += rows.T @ rows
        for a in stops:
            for b in stops[stops.index(a):]:
                # A block carries what it takes to turn products into r: sums, squares and the number of rows.
                rows, cols = slice(a, min(a + BLOCK_COLUMNS, len(shift))), slice(b, min(b + BLOCK_COLUMNS, len(shift)))
                edge = np.concatenate([sums[rows, -1], sums[cols, -1], np.diag(sums)[rows], np.diag(sums)[cols], sums[-1:, -1]])
                packed = np.concatenate([sums[rows, cols].ravel(), edge]).tobytes()
                yield pa.RecordBatch.from_pydict({"first": pa.array([a], pa.int32()), "second": pa.array([b], pa.int32()), "lane": pa.array([TaskContext.get().partitionId()], pa.int64()), "sums": [packed]})

    def add(blocks: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(b.as_py()) for b in blocks.column("sums")], axis=0)
        return blocks.slice(0, 1).set_column(3, "sums", pa.array([total.tobytes()]))

    def correlate(blocks: pa.Table) -> pa.Table:
        a, b = blocks.column("first")[0].as_py(), blocks.column("second")[0].as_py()
        n_a, n_b = (min(BLOCK_COLUMNS, len(shift) - x) for x in (a, b))
        total = np.frombuffer(add(blocks).column("sums")[0].as_py())
        products, (sum_a, sum_b, square_a, square_b, n) = total[: n_a * n_b].reshape(n_a, n_b), np.split(total[n_a * n_b :], np.cumsum([n_a, n_b, n_a, n_b]))
        r = _pearson(products, sum_a[:, None], sum_b, square_a[:, None], square_b, n[0])
        i, j = np.meshgrid(np.arange(a, a + n_a), np.arange(b, b + n_b), indexing="ij")
        wanted = i < j
        return pa.table({"i": pa.array(i[wanted], pa.int32()), "j": pa.array(j[wanted], pa.int32()), "r": pa.array(r[wanted], mask=np.isnan(r[wanted]))})

    partial, lanes = table.mapInArrow(multiply, _PARTIAL), table.rdd.getNumPartitions()
    while lanes > FAN_IN:
        partial = partial.withColumn("lane", F.floor(F.col("lane") / FAN_IN)).groupBy("first", "second", "lane").applyInArrow(add, _PARTIAL)
        lanes = -(-lanes // FAN_IN)
    return partial.groupBy("first", "second").applyInArrow(correlate, "i int, j int, r double")


def series_blocks(n_series: int) -> int:
    """The number of blocks that series are dealt into, which is how often each of them is sent."""
    return max(1, min(SERIES_BLOCKS, -(-n_series // BLOCK_SERIES)), -(-n_series // MOST_SERIES))


def moving_together(series: DataFrame, threshold: float, min_common: int) -> DataFrame:
    """Pairs of series of different datasets with abs(r) > threshold over at least `min_common` common days.

    `series` holds (dataset, column_name, day, value), one row per day. Output:
    dataset1 < dataset2 with their columns, days and r. Series that are constant
    over the common days have no r.
    """
    points = F.collect_list(F.struct(F.datediff("day", F.lit("1970-01-01").cast("date")).alias("day"), "value"))
    rows = series.where("day IS NOT NULL AND value IS NOT NULL").groupBy("dataset", "column_name").agg(points.alias("points"))
    rows = rows.where(F.size("points") >= min_common).select("dataset", "column_name", F.col("points.day").alias("days"), F.col("points.value").alias("values"))
    rows = rows.persist()
    n_blocks = series_blocks(rows.count())
    block = F.pmod(F.xxhash64("dataset", "column_name"), F.lit(n_blocks)).cast("int")
    both = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    dealt = rows.withColumn("block", block).withColumn("other", both)
    dealt = dealt.select("*", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).drop("other")

    def compare(found: pa.Table) -> pa.Table:
        one_block = found.column("a")[0] == found.column("b")[0]
        of_a = found.column("block").to_numpy() == found.column("a")[0].as_py()
        found = found.take(np.argsort(~of_a, kind="stable")).combine_chunks()
        datasets = found.column("dataset").to_pylist()
        place = {d: i for i, d in enumerate(sorted(set(datasets)))}
        order = np.array([place[d] for d in datasets])
        lists = found.column("days").combine_chunks()
        day = pc.dictionary_encode(lists.flatten())
        n_days, day = len(day.dictionary), np.argsort(np.argsort(day.dictionary.to_numpy()))[day.indices.to_numpy()]
        values = found.column("values").combine_chunks().flatten().to_numpy()
        starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(), dtype=np.int64)])

        def tile(first: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
            """Of some series, the days that they have and the values around their mean, a row each."""
            points = slice(starts[first], starts[stop])
            row = np.repeat(np.arange(stop - first), np.diff(starts[first : stop + 1]))
            there, value = np.zeros((stop - first, n_days)), np.zeros((stop - first, n_days))
            there[row, day[points]] = 1
            value[row, day[points]] = values[points]
            return there, np.where(there > 0, value - (value.sum(axis=1) / there.sum(axis=1))[:, None], 0)

        def tiles(first: int, stop: int) -> list[tuple[int, int]]:
            return [(i, min(i + BLOCK_SERIES, stop)) for i in range(first, stop, BLOCK_SERIES)]

        n_a, hits = int(of_a.sum()), [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        for x in tiles(0, n_a):
            there_x, value_x = tile(*x)
            # Within a block, two tiles meet once.
            for y in [y for y in tiles(0, n_a) if y >= x] if one_block else tiles(n_a, len(order)):
                there_y, value_y = (there_x, value_x) if x == y else tile(*y)
                n = there_x @ there_y.T
                sums = value_x @ there_y.T, there_x @ value_y.T, value_x**2 @ there_y.T, there_x @ (value_y**2).T
                r = _pearson(value_x @ value_y.T, *sums, n)
                i, j = np.nonzero((np.abs(r) > threshold) & (n >= min_common))
                n, r, i, j = n[i, j].astype(np.int64), r[i, j], i + x[0], j + y[0]
                wanted = order[i] < order[j] if x == y else order[i] != order[j]
                hits.append((i[wanted], j[wanted], n[wanted], r[wanted]))
        i, j, n, r = (np.concatenate(h) for h in zip(*hits, strict=True))
        swapped = order[i] > order[j]
        ends = np.where(swapped, j, i), np.where(swapped, i, j)
        names = [found.column(c).take(pa.array(end)) for end in ends for c in ("dataset", "column_name")]
        return pa.table([*names, pa.array(n), pa.array(r)], ["dataset1", "column1", "dataset2", "column2", "days", "r"])

    return dealt.groupBy("a", "b").applyInArrow(compare, "dataset1 string, column1 string, dataset2 string, column2 string, days bigint, r double")


def _pearson(products, sum_a, sum_b, square_a, square_b, n) -> np.ndarray:
    """r from sums over common rows; NaN where either side is constant."""
    with np.errstate(divide="ignore", invalid="ignore"):
        covariance = products - sum_a * sum_b / n
        spread_a, spread_b = (square - total**2 / n for square, total in ((square_a, sum_a), (square_b, sum_b)))
        constant = (spread_a <= CONSTANT * square_a) | (spread_b <= CONSTANT * square_b)
        return np.where(constant, np.nan, np.clip(covariance / np.sqrt(spread_a * spread_b), -1, 1))
