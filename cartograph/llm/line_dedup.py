"""Remove repeated lines from documents, also when one word differs.

Two lines are within one word of each other if deleting one word from one or
both leaves equal lines. So every line emits a hash of each of its variants with
one word deleted, and equal variants meet in an aggregate instead of a pairwise
comparison. Only lines that share their first or last half with another line
can have such a partner, and only those emit variants.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.session import materialize
from cartograph.sources.tables import read_table

# From this many words on, lines with one word changed count as repeats: at least four fifths of them agree.
MIN_WORDS = 5
HALVES = ("head", "tail", "head_shorter", "tail_shorter")
# Bits of the filter that keeps rows without partners out of shuffles: 2 MB for each task at any size of input.
FILTER_BITS = 1 << 24


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, line_no) of each line that repeats an earlier one; `doc` is (doc_id, hash of the text).

    Lines are equal if their words are. Earlier means a smaller doc_id (null
    first), then a smaller line number. Blank lines never count as repeats.
    """
    texts = _lines(docs)
    lines = materialize(texts.select("place", "line", *_halves()), "lines")
    distinct = lines.groupBy("line").agg(F.min("place").alias("first"), *[F.first(h).alias(h) for h in HALVES])
    distinct = materialize(distinct, "distinct-lines")
    near = _lines_with_earlier_neighbour(texts, distinct)
    status = distinct.join(near, "line", "left").select("line", "first", F.coalesce("near", F.lit(False)).alias("near"))
    repeats = lines.select("line", "place").join(status, "line").where((F.col("place") != F.col("first")) | F.col("near"))
    return repeats.select("place.doc", "place.line_no")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with text without repeated lines, and `n_dropped`, the number of lines dropped.

    The earliest of equal or nearly equal lines stays. A null text stays null.
    Rows equal in doc_id and text are copies of one document and keep the same lines.
    """
    dropped = repeated_lines(docs).groupBy("doc").agg(F.collect_set("line_no").alias("_dropped"))
    dropped = materialize(dropped.select(F.col("doc.doc_id").alias("_id"), F.col("doc.text").alias("_text"), "_dropped"), "repeated-lines")
    text = F.xxhash64(docs["text"])
    concerned = _may_hold(dropped.select("_text"), text)  # the others needn't be shuffled
    found = docs.where(concerned).join(dropped.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(F.col("_id")) & (text == F.col("_text")), "left")
    kept = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains("_dropped", i))
    new_text = F.when(F.col("_dropped").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    changed = found.select(*[new_text.alias(c) if c == "text" else docs[c] for c in docs.columns], F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"))
    return changed.unionAll(docs.where(~concerned).withColumn("n_dropped", F.lit(0)))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines that no earlier document or line has."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank: its place, its text with single blanks, a 128-bit key of that, and its number of words."""
    doc = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc")
    odd = reduce(or_, [F.contains("text", F.lit(blank)) for blank in ("  ", "\t", "\r", "\f", "\x0B")])
    plain = F.split(F.when(odd, F.regexp_replace("text", r"[ \t\r\f\x0B]{2,}|[\t\r\f\x0B]", " ")).otherwise(F.col("text")), "\n")
    lines = docs.select(doc, F.transform(plain, F.trim).alias("lines")).select("doc", F.posexplode("lines").alias("line_no", "text"))
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    n_words = F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    return lines.where("text != ''").select(F.struct("doc", "line_no").alias("place"), "text", key.alias("line"), n_words.alias("n_words"))


def _halves() -> list[Column]:
    """Hashes of the first and last half of a line's text; null for short lines.

    Partners have n and n, or n and n - 1 words. Cut as for the shorter length,
    they are equal at one end at least.
    """
    n, columns = F.col("n_words"), []
    for name in HALVES:
        length = n - 1 if name.endswith("shorter") else n
        half = (length / 2).cast("int")
        count = half if name.startswith("head") else half - length
        columns.append(F.when(n >= MIN_WORDS, F.xxhash64(F.lit(name[:4]), length, F.call_function("substring_index", F.col("text"), F.lit(" "), count))).alias(name))
    return columns


def _may_hold(keys: DataFrame, key: Column) -> Column:
    """Whether `key` may be among the hashes in the only column of `keys`: true for all that are, and for few others.

    The hashes set bits in an array of fixed size, which every task can hold.
    It saves shuffling rows that have no partner; a join still decides.
    """
    spark, (name,) = keys.sparkSession, keys.columns
    word, bit = (lambda h: F.shiftright(F.pmod(h, F.lit(FILTER_BITS)), 6)), (lambda h: F.pmod(h, F.lit(64)).cast("int"))
    one_bit = F.element_at(F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]), bit(F.col(name)) + 1)
    words = keys.where(F.col(name).isNotNull()).groupBy(word(F.col(name)).alias("id")).agg(F.bit_or(one_bit).alias("bits"))
    all_words = spark.range(FILTER_BITS // 64).join(words, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("word"))
    array = materialize(all_words.agg(F.array_sort(F.collect_list("word")).alias("words")).select(F.col("words.bits").alias("words")), "key-filter").scalar()
    found = F.element_at(array, word(key).cast("int") + 1)
    return F.coalesce(F.getbit(found, bit(key)) == 1, F.lit(False))


def _lines_with_earlier_neighbour(all_lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """(line, near = true) of the distinct lines that have an earlier one within one word."""
    halves = distinct.select("line", F.explode(F.array(*HALVES)).alias("half")).where("half IS NOT NULL")
    shared = materialize(halves.groupBy("half").count().where("count > 1").select("half"), "shared-halves")
    candidates = halves.where(_may_hold(shared, F.col("half"))).join(shared, "half", "left_semi").select("line").distinct()
    candidates = materialize(candidates, "candidate-keys")
    text = all_lines.where(_may_hold(candidates.select("line.a"), F.col("line.a"))).join(candidates, "line", "left_semi")
    earliest = text.groupBy("line").agg(F.min(F.struct("place", "text")).alias("e"))
    lines = materialize(earliest.select("line", F.col("e.place").alias("first"), F.split("e.text", " ").alias("words")), "candidate-lines")

    # Most variants have no equal: only their keys are shuffled, and the few that met go on with their lines.
    total = lambda by: F.aggregate(F.transform("words", lambda word, i: _word_hash(word, i - by)), F.lit(0).cast("bigint"), lambda sum_, x: sum_ + x)
    summed = lines.select("*", total(0).alias("total"), total(1).alias("total_moved"))
    keys = summed.select("line", "first", F.explode(_variants()).alias("variant")).select("line", "first", "variant.*")
    met = materialize(keys.groupBy("key").count().where("count > 1").select("key"), "shared-variants")
    keys = materialize(keys.where(_may_hold(met, F.col("key"))).join(met, "key", "left_semi"), "variants")

    # The earliest line of each role under a key is enough: others are near it too.
    earliest = keys.groupBy("key").agg(
        F.min(F.when(F.col("role") != "longer", F.struct("first", "line"))).alias("early"),
        F.min(F.when(F.col("role") == "longer", F.struct("first", "line"))).alias("early_longer"),
    )
    met = keys.join(earliest, "key")
    partner = F.when(F.col("role") == "whole", F.col("early_longer")).otherwise(F.col("early"))
    pairs = met.withColumn("partner", partner).where("partner.first < first").select("line", F.col("partner.line").alias("other")).distinct()

    # Hashes may collide: make sure that the two lines differ by one word at most.
    texts = lines.select("line", "words")
    others = lines.select(F.col("line").alias("other"), F.col("words").alias("other_words"))
    return pairs.join(texts, "line").join(others, "other").where(_one_word_apart("words", "other_words")).select("line", F.lit(True).alias("near")).distinct()


def _word_hash(word: Column, at: Column) -> Column:
    """40 bits, so that sums over a line can't overflow."""
    return F.shiftright(F.xxhash64(word, at), 24)


def _variants() -> Column:
    """Hashed keys of the variants of `words`, with their role; `total` and `total_moved` sum up the hashes of all words.

    A variant's hash adds up hashes of word and position; words behind the deleted
    one move up by one. One word changed: equal variants, deleted at the same
    place (`changed`). One word more: a variant (`longer`) equals a `whole` line.
    """
    n = F.size("words")
    both = F.transform("words", lambda word, i: F.struct(_word_hash(word, i).alias("here"), _word_hash(word, i - 1).alias("moved")))
    start = F.struct(F.lit(0).cast("bigint").alias("before"), F.col("total_moved").alias("after"), F.array().cast("array<bigint>").alias("hashes"))

    def without(seen: Column, word: Column) -> Column:
        after = seen["after"] - word["moved"]
        hashes = F.concat(seen["hashes"], F.array(seen["before"] + after))
        return F.struct((seen["before"] + word["here"]).alias("before"), after.alias("after"), hashes.alias("hashes"))

    key = lambda role, *parts: F.struct(F.xxhash64(*parts).alias("key"), F.lit(role).alias("role"))
    changed = F.transform("words", lambda word, i: key("changed", F.col("total") - _word_hash(word, i), n, i))
    longer = F.transform(F.aggregate(both, start, without, lambda seen: seen["hashes"]), lambda h: key("longer", h, n - 1))
    return F.concat(changed, longer, F.array(key("whole", F.col("total"), n)))


def _one_word_apart(a: str, b: str) -> Column:
    """Whether two word arrays become equal by changing, adding or removing one word at most."""
    n, m = F.size(a), F.size(b)
    differs = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    start = F.array_position(differs, True).cast("int")  # from 1; the first place where they differ
    rest = lambda words, skip: F.slice(words, start + skip, F.greatest(n, m))
    same_length = (n == m) & (rest(a, 1) == rest(b, 1))
    return (start == 0) | same_length | ((n == m + 1) & (rest(a, 1) == rest(b, 0))) | ((m == n + 1) & (rest(a, 0) == rest(b, 1)))
