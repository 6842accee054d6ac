"""Keep the most mentioned hashtags of an endless stream in a summary of fixed size.

The summary holds at most `SIZE` tags with a count each. After a batch is added,
the count of the first tag that doesn't fit is taken off all others, and tags
left with nothing are forgotten. Each such step takes as much off SIZE + 1 tags
at once, so no count falls short by more than a SIZE-th of all mentions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.sources.store import exists, jvm_fs
from cartograph.streaming.trends import mentions

SIZE = 2000
TOP = 100
SUMMARY_SCHEMA = "tag string, mentions bigint"


def add_counts(summary: DataFrame, counts: DataFrame, size: int = SIZE) -> DataFrame:
    """The summary (tag, mentions) with new counts added, cut to `size` tags again."""
    total = summary.unionByName(counts).groupBy("tag").agg(F.sum("mentions").alias("mentions"))
    largest = total.orderBy(F.desc("mentions"), "tag").limit(size + 1)
    place = F.row_number().over(Window.orderBy(F.desc("mentions"), "tag"))  # over size + 1 rows
    over = F.max(F.when(F.col("place") > size, F.col("mentions"))).over(Window.partitionBy(F.lit(0)))
    cut = largest.withColumn("place", place).withColumn("mentions", F.col("mentions") - F.coalesce(over, F.lit(0)))
    return cut.where(f"mentions > 0 AND place <= {size}").select("tag", "mentions")


class TopTags:
    """A restartable summary of the mentions in a stream of posts, stored under `root`, a small file per batch.

    A batch that comes again after a restart isn't added again. Summaries that
    this object wrote are removed once the next but one is there.
    """

    def __init__(self, root: str, size: int = SIZE):
        self.root, self.size = root, size
        self._written: list[int] = []

    def _path(self, batch_id: int, *parts: str) -> str:
        return os.path.join(self.root, f"summary-{batch_id:012d}", *parts)

    def summary(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """The summary after a batch, or after the last one."""
        if batch_id is None:
            fs, pattern = jvm_fs(spark, os.path.join(self.root, "summary-*", "_SUCCESS"))
            stored = sorted(s.getPath().getParent().getName() for s in fs.globStatus(pattern) or [])
            batch_id = int(stored[-1].split("-")[1]) if stored else -1
        if batch_id < 0:
            return spark.createDataFrame([], SUMMARY_SCHEMA)
        return spark.read.schema(SUMMARY_SCHEMA).parquet(self._path(batch_id))

    def process(self, posts: DataFrame, batch_id: int) -> None:
        spark = posts.sparkSession
        if exists(spark, self._path(batch_id, "_SUCCESS")):
            return
        counts = mentions(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("mentions"))
        add_counts(self.summary(spark, batch_id - 1), counts, self.size).coalesce(1).write.mode("overwrite").parquet(self._path(batch_id))
        self._written.append(batch_id)
        for old in [b for b in self._written if b < batch_id - 1]:
            fs, path = jvm_fs(spark, self._path(old))
            fs.delete(path, True)
            self._written.remove(old)

    def start(self, stream: DataFrame, checkpoint: str):
        """Add what the stream holds now, from where the last run stopped."""
        return stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def top(self, spark: SparkSession, most: int = TOP) -> DataFrame:
        """The most mentioned tags: rank, tag, mentions."""
        listed = self.summary(spark).orderBy(F.desc("mentions"), "tag").limit(most)
        return listed.select(F.row_number().over(Window.orderBy(F.desc("mentions"), "tag")).alias("rank"), "tag", "mentions")
