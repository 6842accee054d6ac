"""Features as they were known before a given day, so that nothing later leaks into training.

Events are first added up per key and day. Only these sums are put in order of
time, so a key with very many events is no more work than its number of days.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_before(asked: DataFrame, events: DataFrame, measures: Iterable[str], latest: Iterable[str] = ()) -> DataFrame:
    """What the events (key, day, ...) before each asked (key, day) say: one row per different key and day.

    `events` counts them, avg_<measure> averages non-null values, and last_day
    is the day of the latest. `latest` names columns to take from the latest
    event as last_<column>: the greatest by the first of them, then by the next.
    Events of the same day or without a key or day don't count.
    """
    measures, latest = list(measures), list(latest)
    sums = [a for m in measures for a in (F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}"))]
    last = F.max(F.struct("day", *latest)).alias("last")
    daily = events.where("key IS NOT NULL AND day IS NOT NULL").groupBy("key", "day").agg(F.count(F.lit(1)).alias("events"), last, *sums)
    days = asked.where("key IS NOT NULL AND day IS NOT NULL").select("key", "day").distinct().withColumn("asked", F.lit(True))
    together = daily.unionByName(days, allowMissingColumns=True)
    before = Window.partitionBy("key").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = together.select(
        "key", "day", "asked",
        F.coalesce(F.sum("events").over(before), F.lit(0)).alias("events"),
        F.max("last").over(before).alias("last"),
        *[F.try_divide(F.sum(f"sum_{m}").over(before), F.sum(f"n_{m}").over(before)).alias(f"avg_{m}") for m in measures],
    )
    return known.where("asked").select("key", "day", "events", *[f"avg_{m}" for m in measures], *[F.col(f"last.{c}").alias(f"last_{c}") for c in ("day", *latest)])
