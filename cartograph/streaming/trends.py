"""Trending hashtags over sliding event-time windows, for stored posts and for a live stream.

The same functions serve both: `mentions`, `late_flags`, `pane_counts` and
`window_counts` take a DataFrame of posts, and the stream applies them to each
micro-batch inside `foreachBatch`.

Lateness is exact per row: a post is late when its `created_at` is more than
the allowed lateness before the largest `created_at` among posts received
strictly earlier. The running maximum is computed without a global sort, in
three levels: over the arrival times of one second, over the seconds of one
block of about an hour, and over the few blocks. No task orders more than that.

Windows are counted from two-second panes: mentions are first counted per
(pane, tag) with a map-side partial aggregate, and only those counts are
spread over the windows that contain the pane.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph.sources.store import exists, jvm_fs

SLIDE_SECONDS = 2
WINDOW_LENGTHS = (10, 60)
LATENESS_SECONDS = 60
TOP = 10
CHUNK_SECONDS = 1
BLOCK_CHUNKS = 4096

TREND_SCHEMA = T.StructType(
    [
        T.StructField("window_seconds", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("tag", T.StringType()),
        T.StructField("mentions", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
RANKED_COLUMNS = ["window_start", "window_end", "tag", "mentions", "rank"]


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def keyword_filter(posts: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Posts with a token (split on single spaces, lower-cased, one leading # removed) equal to a keyword."""
    words = sorted({k.lower() for k in keywords})
    if not words:
        return posts
    tokens = F.split(F.col("text"), " ")
    return posts.where(F.exists(tokens, lambda t: F.regexp_replace(F.lower(t), "^#", "").isin(words)))


def mentions(posts: DataFrame) -> DataFrame:
    """One row per hashtag mention: tokens split on the space character that start with #."""
    exploded = posts.select("post_id", "created_at", F.posexplode(F.split(F.col("text"), " ")).alias("position", "tag"))
    return exploded.where(F.col("tag").startswith("#")).select(
        "post_id", "created_at", F.col("position").cast("int").alias("position"), "tag"
    )


def late_flags(posts: DataFrame, prior_horizon: Column | None = None, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Add `horizon` (largest created_at among rows received strictly earlier) and `late`.

    `prior_horizon` is the horizon carried in from earlier input (a stream's previous batches).
    """
    chunk = F.floor(_micros(F.col("received_at")) / F.lit(CHUNK_SECONDS * 1_000_000)).cast("bigint")
    arrivals = posts.groupBy("received_at").agg(F.max("created_at").alias("_0")).withColumn("_chunk", chunk)
    arrivals = arrivals.withColumn("_block", F.floor(F.col("_chunk") / BLOCK_CHUNKS))
    chunks = arrivals.groupBy("_block", "_chunk").agg(F.max("_0").alias("_1"))
    blocks = chunks.groupBy("_block").agg(F.max("_1").alias("_2"))

    def before(value: str, order: str, *within: str) -> Column:
        return F.max(value).over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)).alias(value)

    horizons = (
        arrivals.select("received_at", "_chunk", before("_0", "received_at", "_chunk"))
        .join(chunks.select("_block", "_chunk", before("_1", "_chunk", "_block")), "_chunk")
        .join(blocks.select("_block", before("_2", "_block")), "_block")  # some twenty rows per day
    )
    horizon = F.greatest("_0", "_1", "_2", *([] if prior_horizon is None else [prior_horizon]))
    flagged = posts.join(horizons.select("received_at", horizon.alias("horizon")), "received_at").select(*posts.columns, "horizon")
    late = F.coalesce(_micros(F.col("horizon")) - _micros(F.col("created_at")) > F.lit(lateness * 1_000_000), F.lit(False))
    return flagged.withColumn("late", late)


def quarantine(flagged: DataFrame) -> DataFrame:
    """The late rows with how late they were, in seconds."""
    return flagged.where("late").select(
        "post_id", "created_at", "received_at",
        ((_micros(F.col("horizon")) - _micros(F.col("created_at"))) / F.lit(1e6)).alias("lateness_seconds"),
    )


def pane_counts(tagged: DataFrame, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Mentions per (pane, tag), a pane being the slide-long interval holding created_at (epoch seconds)."""
    pane = (F.floor(_micros(F.col("created_at")) / F.lit(slide * 1_000_000)) * slide).cast("bigint")
    return tagged.groupBy(pane.alias("pane"), "tag").agg(F.count(F.lit(1)).alias("n"))


def windows_of_panes(panes: DataFrame, length: int, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Spread pane counts over the windows of `length` seconds that contain them (no aggregation)."""
    steps = length // slide
    starts = F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda k: F.col("pane") - k.cast("bigint") * slide)
    return panes.select(F.explode(starts).alias("start"), "tag", "n").select(
        F.lit(length).alias("window_seconds"), "start", "tag", "n"
    )


def window_counts(panes: DataFrame, length: int, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Mentions per window [start, start + length) starting at every multiple of `slide` seconds."""
    spread = windows_of_panes(panes, length, slide)
    counts = spread.groupBy("window_seconds", "start", "tag").agg(F.sum("n").alias("mentions"))
    return _with_bounds(counts)


def _with_bounds(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.col("window_seconds").cast("int").alias("window_seconds"),
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + F.col("window_seconds")).alias("window_end"),
        "tag",
        F.col("mentions").cast("bigint").alias("mentions"),
    )


def rank_top(counts: DataFrame, top: int = TOP) -> DataFrame:
    """Rank tags per window by mentions (descending), then tag (code point order); keep the top ones."""
    w = Window.partitionBy("window_seconds", "window_start").orderBy(F.desc("mentions"), F.asc("tag"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def distinct_tags(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_seconds", "window_start", "window_end").agg(F.count(F.lit(1)).alias("tags"))


def on_time_panes(posts: DataFrame, lateness: int = LATENESS_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    flagged = late_flags(posts, lateness=lateness)
    return pane_counts(mentions(flagged.where(~F.col("late"))), slide)


def trending(posts: DataFrame, lengths: Iterable[int] = WINDOW_LENGTHS, drop_late: bool = True, top: int = TOP) -> DataFrame:
    """Batch form of the trend stream: top tags per sliding window over stored posts."""
    panes = on_time_panes(posts) if drop_late else pane_counts(mentions(posts))
    panes = panes.persist()
    out = None
    for length in lengths:
        part = rank_top(window_counts(panes, length), top)
        out = part if out is None else out.unionByName(part)
    return out


class TrendStream:
    """Exact, restartable trend ranking over a stream of posts, run through `foreachBatch`.

    State lives under `root`, one partition per batch id, so a batch that is
    replayed after a failure overwrites exactly what it wrote before:

    - `horizon/`: the largest created_at seen up to each batch;
    - `open/`: pane counts still needed by windows that are not complete;
    - `trends/`: ranked rows of windows completed in each batch (both lengths);
    - `quarantine/`: posts dropped for arriving too late.

    A window is complete once the horizon minus the allowed lateness reaches its
    end: every later post in it would be late. `finish` flushes the windows left
    open when a bounded input has been fully read.

    A batch reads the state of the one before it alone, so older horizons and
    open windows that this object wrote are removed as it goes on. `trends` is
    written last and once per batch, in one file, so other streams can read it.
    """

    def __init__(self, root: str, lengths: Iterable[int] = WINDOW_LENGTHS, slide: int = SLIDE_SECONDS,
                 lateness: int = LATENESS_SECONDS, top: int = TOP, keywords: Iterable[str] = ()):
        self.root = root
        self.lengths = tuple(lengths)
        self.slide = slide
        self.lateness = lateness
        self.top = top
        self.keywords = tuple(keywords)
        self._states: list[int] = []  # batches whose state this object wrote and hasn't removed

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _state(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        path = self.path(name, f"batch_id={batch_id}")
        if batch_id < 0:  # nothing precedes the first batch; any other state must be readable
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def _last_batch(self, spark: SparkSession) -> int | None:
        fs_path = self.path("horizon")
        fs, hpath = jvm_fs(spark, fs_path)
        if not fs.exists(hpath):
            return None
        ids = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(hpath) if s.getPath().getName().startswith("batch_id=")]
        return max(ids) if ids else None

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, f"batch_id={batch_id}"))

    def _publish(self, trends: DataFrame, batch_id: int) -> None:
        """Write a batch's ranking: the top tags of the windows it completed, so one small file.

        All tasks rank windows, and only the top tags are brought together.
        """
        self._write(trends.repartition(1), "trends", batch_id)

    def _forget(self, spark: SparkSession, before: int) -> None:
        """Remove the state of earlier batches that was written here."""
        for batch_id in [b for b in self._states if b < before]:
            for name in ("open", "horizon"):
                fs, path = jvm_fs(spark, self.path(name, f"batch_id={batch_id}"))
                fs.delete(path, True)
            self._states.remove(batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if exists(spark, self.path("trends", f"batch_id={batch_id}", "_SUCCESS")):
            return  # finished before a restart
        batch = keyword_filter(batch, self.keywords)
        prev = self._state(spark, "horizon", batch_id - 1, "horizon_us bigint").collect()
        prev_us = prev[0]["horizon_us"] if prev else None
        prior = F.timestamp_micros(F.lit(prev_us)) if prev_us is not None else None
        flagged = late_flags(batch, prior, self.lateness).persist()
        self._write(quarantine(flagged), "quarantine", batch_id)
        new_max = flagged.agg(F.max(_micros(F.col("created_at"))).alias("m")).collect()[0]["m"]
        seen = [h for h in (prev_us, new_max) if h is not None]
        horizon_us = max(seen) if seen else None
        panes = pane_counts(mentions(flagged.where(~F.col("late"))), self.slide)
        open_prev = self._state(spark, "open", batch_id - 1, "pane bigint, tag string, n bigint")
        # By tag, so that counts are spread over windows and added up where they are. A tag has a row per pane at most.
        merged = open_prev.unionByName(panes).repartition("tag").groupBy("pane", "tag").agg(F.sum("n").alias("n")).persist()
        prev_wm = prev_us / 1e6 - self.lateness if prev_us is not None else None
        wm = horizon_us / 1e6 - self.lateness if horizon_us is not None else None
        longest = max(self.lengths)
        still_open = merged if wm is None else merged.where(F.col("pane") + longest > wm)
        self._write(still_open, "open", batch_id)
        self._write(spark.createDataFrame([(horizon_us,)], "horizon_us bigint").coalesce(1), "horizon", batch_id)
        self._publish(self._complete(merged, prev_wm, wm), batch_id)
        self._states.append(batch_id)
        self._forget(spark, before=batch_id - 1)
        flagged.unpersist()
        merged.unpersist()

    def _complete(self, panes: DataFrame, after: float | None, upto: float | None) -> DataFrame:
        """Ranked rows of windows whose end lies in (after, upto]; all remaining windows when upto is None."""
        out = None
        for length in self.lengths:
            spread = windows_of_panes(panes, length, self.slide)
            end = F.col("start") + length
            if upto is not None:
                spread = spread.where(end <= upto)
            if after is not None:
                spread = spread.where(end > after)
            counts = _with_bounds(spread.groupBy("window_seconds", "start", "tag").agg(F.sum("n").alias("mentions")))
            part = rank_top(counts, self.top)
            out = part if out is None else out.unionByName(part)
        return out.select(*[f.name for f in TREND_SCHEMA.fields])

    def finish(self, spark: SparkSession) -> None:
        """Flush the windows still open after a bounded input has been read completely."""
        last = self._last_batch(spark)
        if last is None:
            return
        prev = self._state(spark, "horizon", last, "horizon_us bigint").collect()
        prev_us = prev[0]["horizon_us"] if prev else None
        after = prev_us / 1e6 - self.lateness if prev_us is not None else None
        panes = self._state(spark, "open", last, "pane bigint, tag string, n bigint")
        self._write(spark.createDataFrame([(prev_us,)], "horizon_us bigint"), "horizon", last + 1)
        self._write(panes.limit(0), "open", last + 1)
        empty = "post_id bigint, created_at timestamp, received_at timestamp, lateness_seconds double"
        self._write(spark.createDataFrame([], empty), "quarantine", last + 1)
        self._publish(self._complete(panes, after, None), last + 1)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        """Start the query: each micro-batch goes through `process`; progress is checkpointed."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{self.slide} seconds")
        return writer.start()

    def trends(self, spark: SparkSession, window_seconds: int | None = None) -> DataFrame:
        path = self.path("trends")
        df = spark.read.schema(TREND_SCHEMA).parquet(path) if self._last_batch(spark) is not None else spark.createDataFrame([], TREND_SCHEMA)
        df = df.select(*[f.name for f in TREND_SCHEMA.fields])
        if window_seconds is not None:
            df = df.where(F.col("window_seconds") == window_seconds)
        return df

    def quarantined(self, spark: SparkSession) -> DataFrame:
        schema = "post_id bigint, created_at timestamp, received_at timestamp, lateness_seconds double"
        if self._last_batch(spark) is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path("quarantine")).select("post_id", "created_at", "received_at", "lateness_seconds")


def latest_ranking(trends: DataFrame) -> DataFrame:
    """Rows of the most recent window_end present, ordered by rank."""
    last = trends.agg(F.max("window_end").alias("window_end"))
    return trends.join(F.broadcast(last), "window_end").select(*RANKED_COLUMNS).orderBy("rank")


POST_COLUMNS = ["post_id", "created_at", "received_at", "author", "text"]


def filtered_posts(stream: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """The post stream reduced to posts that mention a keyword (all posts for no keywords)."""
    return keyword_filter(stream, keywords).select(*POST_COLUMNS)


def write_stream(df: DataFrame, path: str, checkpoint: str):
    """Append a stream to Parquet files with a checkpoint, reading all input available now."""
    return df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
