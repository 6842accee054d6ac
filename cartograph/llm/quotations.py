"""Rebuild conversations from messages that quote each other.

Replies carry the message they answer as lines marked with ">", and what that
one quoted with ">>". A hash of the quoted words finds the original message, so
threads come together without any reply header, and the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.session import materialize

# A quoted line counts on its own from this many words on, when its passage is cut short.
MIN_LINE_WORDS = 5
MARKS = r"^(?:[ \t]{0,3}>)+"


def parse_quotes(messages: DataFrame) -> DataFrame:
    """(message_id, text, quotes): what a message says itself, and what it quotes at each level, nearest first.

    The level of a line is its number of leading ">" marks. Lines of one level
    belong together, so answers written between quoted lines don't split a quote.
    """
    lines = F.transform(F.split("text", "\r?\n"), lambda x: F.struct(F.length(F.translate(F.regexp_extract(x, MARKS, 0), " \t", "")).alias("level"), F.regexp_replace(x, MARKS + " ?", "").alias("line")))
    at_level = lambda level: F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["line"]), "\n")
    levels = F.array_sort(F.array_distinct(F.filter(F.transform("lines", lambda x: x["level"]), lambda level: level > 0)))
    parsed = messages.select("message_id", F.coalesce(lines, F.array().cast("array<struct<level:int,line:string>>")).alias("lines"))
    return parsed.select("message_id", F.trim(at_level(0)).alias("text"), F.transform(levels, lambda level: F.struct(level.alias("level"), at_level(level).alias("quote"))).alias("quotes"))


def hash_quotes(parsed: DataFrame) -> DataFrame:
    """(message_id, text, told, asked): hashes that a message is found by, and those of every level it quotes.

    Both hold the words together with what they quoted themselves, and the
    words alone; `asked` also has the longest line. Texts and quotes without
    words have no hashes.
    """
    longest = lambda quote: F.array_max(F.transform(_long_lines(quote), lambda x: F.struct(F.length(x).alias("n"), x.alias("line"))))["line"]
    quotes = F.transform("quotes", lambda x: F.struct(x["level"].alias("level"), _normalized(x["quote"]).alias("words"), longest(x["quote"]).alias("line")))
    words = parsed.select("message_id", "text", _normalized(F.col("text")).alias("words"), quotes.alias("quotes"))

    def below(level: Column, i: Column) -> Column:
        """The words one level deeper than the quote before place i."""
        deeper = F.get("quotes", i)
        return F.when(deeper["level"] == level + 1, deeper["words"]).otherwise("")

    told = F.when(F.col("words") != "", F.array(_hash(F.concat_ws("\n", "words", below(F.lit(0), F.lit(0)))), _hash(F.col("words"))))
    asked = F.transform("quotes", lambda x, i: F.struct(x["level"].alias("level"), x["words"].alias("words"), F.array(_hash(F.concat_ws("\n", x["words"], below(x["level"], i + 1))), _hash(x["words"]), _hash(x["line"])).alias("hashes")))
    asked = F.transform(F.filter(asked, lambda x: x["words"] != ""), lambda x: F.struct(x["level"].alias("level"), x["hashes"].alias("hashes")))
    return words.select("message_id", "text", told.alias("told"), asked.alias("asked"))


def link_replies(hashed: DataFrame) -> DataFrame:
    """(message_id, reply_to) for every message that quotes an earlier one.

    The nearest level that is found counts. A quote is looked up with what it
    quoted itself, then alone, then by its longest line. Of several originals
    with equal words the latest before the reply is taken.
    """
    spark = hashed.sparkSession
    # Blocks of neighbouring ids, so that a text sent very often is searched in many tasks.
    by_id = hashed.select("message_id", "told", "asked").repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "message_id")
    hashes = materialize(by_id.withColumn("block", F.spark_partition_id()), "message-hashes")
    quotes = hashes.select("message_id", "block", F.explode("asked").alias("quote"))
    asked = quotes.select("message_id", "block", "quote.level", F.posexplode("quote.hashes").alias("way", "key")).where("key IS NOT NULL")
    told = hashes.select("message_id", "block", F.explode("told").alias("key"))
    found = materialize(_nearest(_latest_earlier(asked.where("way < 2"), told)), "found-quotes")

    # Lines are only looked up where no whole quote of that level or a nearer one was found.
    nearest = found.select("message_id", F.col("found.level").alias("found_level"))
    lines = asked.where("way = 2").join(nearest, "message_id", "left").where("found_level IS NULL OR level < found_level").drop("found_level")
    lines = materialize(lines, "lines-to-find")
    if not lines.isEmpty():
        told = hashed.select("message_id", F.explode(F.transform(_long_lines("text"), _hash)).alias("key")).join(lines.select("key").distinct(), "key", "left_semi")
        told = told.join(hashes.select("message_id", "block").distinct(), "message_id")
        by_line = _nearest(_latest_earlier(lines, told))
        found = found.unionByName(by_line).groupBy("message_id").agg(F.min("found").alias("found"))
    return found.select("message_id", F.col("found.original").alias("reply_to"))


def _latest_earlier(asked: DataFrame, told: DataFrame) -> DataFrame:
    """`asked` with the latest `original` before it that has its key; rows without one are left out.

    Each block of ids is searched for itself. It also gets, for each key, the
    latest original of all blocks before it: one row a block at most.
    """
    told = told.select("key", "block", "message_id", F.col("message_id").alias("original"))
    events = asked.select("key", "block", "message_id", "level", "way").unionByName(told, allowMissingColumns=True)
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("key", "block").agg(F.max("original").alias("latest")).select("key", "block", F.max("latest").over(before).alias("original"))
    events = events.unionByName(carried.where("original IS NOT NULL").withColumn("message_id", F.col("original")), allowMissingColumns=True)
    # A message's own text comes after its quotes: it can't answer itself.
    so_far = Window.partitionBy("key", "block").orderBy("message_id", F.col("level").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("original", F.max("original").over(so_far)).where("level IS NOT NULL AND original IS NOT NULL")


def _nearest(found: DataFrame) -> DataFrame:
    """(message_id, found): of each message's originals the one of the nearest level, by the surest way."""
    return found.groupBy("message_id").agg(F.min(F.struct("level", "way", "original")).alias("found"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """(message_id, reply_to, conversation_id, depth, text) of each message, its text without quotes.

    conversation_id is the message that began the thread and depth the number
    of messages in between plus one, 0 for the first. A message never precedes
    what it answers in order of message_id, so (depth, message_id) is reply order.
    Null texts become empty; repeated rows stay, as do other messages' rows; a
    null message_id takes no part. Other columns are ignored.
    """
    hashed = materialize(hash_quotes(parse_quotes(messages.where("message_id IS NOT NULL"))), "parsed-messages")
    links = materialize(link_replies(hashed), "reply-links")
    threads = _roots(links)
    placed = hashed.select("message_id", "text").join(links, "message_id", "left").join(threads, "message_id", "left")
    return placed.select("message_id", "reply_to", F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "text")


def _roots(links: DataFrame) -> DataFrame:
    """(message_id, root, depth): follow replies upwards, twice as far each turn."""
    reached = links.select("message_id", F.col("reply_to").alias("root"), F.lit(1).alias("depth"))
    while True:
        above = reached.select(F.col("message_id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        step = reached.join(above, "root", "left")
        reached = materialize(step.select("message_id", F.coalesce("higher", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")), "thread-roots")
        if reached.where("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")


def _normalized(text: Column) -> Column:
    """Words in lower case with single blanks between."""
    return F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))


def _hash(words: Column) -> Column:
    return F.unhex(F.md5(words))


def _long_lines(text: Column | str) -> Column:
    lines = F.transform(F.split(text, "\n"), _normalized)
    return F.filter(lines, lambda x: F.length(x) - F.length(F.translate(x, " ", "")) >= MIN_LINE_WORDS - 1)
