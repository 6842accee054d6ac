"""Follow how long each hashtag stays among the most mentioned.

The ranking of completed windows is read as a stream, and each tag has a small
state of its own: the spell it is in. A spell ends when a window passes without
the tag. It is written then, once, and its state is dropped, so what is kept
never exceeds the tags that are ranked at the moment.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cartograph.streaming.trends import SLIDE_SECONDS, TREND_SCHEMA

# Windows are kept by the second of their start.
SPELL = "first_window bigint, last_window bigint, windows bigint, best_rank int, peak_mentions bigint"
SPELL_SCHEMA = f"tag string, {SPELL}"
SPELL_ROW = Row("tag", *[c.split()[0] for c in SPELL.split(", ")])
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"


class SpellTracker(StatefulProcessor):
    """Per tag: lengthen the open spell window by window, and give it out when a window is missed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spell = handle.getValueState("spell", SPELL)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        open_ = self.spell.get() if self.spell.exists() else None
        if open_:
            self.handle.deleteTimer(_expiry(open_[1]))
        for row in sorted(rows, key=lambda r: r.start):
            start, rank, mentions = row.start, row.rank, row.mentions
            if open_ and start <= open_[1]:
                continue  # counted before a restart
            if open_ and start == open_[1] + SLIDE_SECONDS:
                open_ = (open_[0], start, open_[2] + 1, min(open_[3], rank), max(open_[4], mentions))
            else:
                if open_:
                    yield SPELL_ROW(key[0], *open_)
                open_ = (start, start, 1, rank, mentions)
        self.spell.update(tuple(open_))
        self.handle.registerTimer(_expiry(open_[1]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.spell.exists():
            yield SPELL_ROW(key[0], *self.spell.get())
            self.spell.clear()

    def close(self) -> None:
        pass


def _expiry(last_window: int) -> int:
    """When a spell is over, in milliseconds: a later window has been ranked without it."""
    return (last_window + SLIDE_SECONDS) * 1000


def follow_spells(spark: SparkSession, trends: str, window_seconds: int, path: str, checkpoint: str):
    """Read the rankings that are there, from where the last run stopped, and append the spells that ended to `path`."""
    ranked = spark.readStream.schema(TREND_SCHEMA).option("recursiveFileLookup", "true").parquet(trends)
    # A window's rows come together, so one that is later than all before is never late.
    ranked = ranked.where(F.col("window_seconds") == window_seconds).withColumn("start", F.unix_seconds("window_start")).withWatermark("window_start", "0 seconds")
    spells = ranked.groupBy("tag").transformWithState(SpellTracker(), SPELL_SCHEMA, "Append", "EventTime")
    writer = _readable(spells).writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    before = spark.conf.get(PROVIDER_SETTING)
    spark.conf.set(PROVIDER_SETTING, STATE_STORE)
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(PROVIDER_SETTING, before)


def ended_spells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPELL_SCHEMA.replace("window bigint", "window timestamp")).parquet(path)


def open_spells(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The spells that tags are in, from the state of the last run."""
    state = spark.read.format("statestore").option("stateVarName", "spell").load(checkpoint)
    return _readable(state.select("key.tag", "value.*"))


def _readable(spells: DataFrame) -> DataFrame:
    """The windows of spells as times."""
    return spells.withColumns({c: F.timestamp_seconds(c) for c in ("first_window", "last_window")})
