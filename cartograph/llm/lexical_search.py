"""Rank documents for many queries by the words they share, exactly.

Tasks hold some documents at a time, with a bitmap per query term that marks the
documents holding it. Turning a query's bitmaps on their side gives every
document a mask of the terms it matches. Documents of equal mask share an upper
bound of their score, so masks are scored from the highest bound down, until no
mask left can reach the k-th best score found.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.llm import files
from cartograph.session import materialize
from cartograph.sources.tables import read_table

TOP = 50
# Half of a document's length factor, in percent, follows its length over the average; each percent damps a term's score by so much.
LENGTH_SHARE, LENGTH_WEIGHT = 50, 20
# Queries that tasks read and answer at a time, and terms whose documents a task counts before it passes them on.
QUERY_BLOCK = 1000
COUNTED_TERMS = 1_000_000
# ASCII letters and digits stay, in lower case, and so does everything beyond ASCII; the rest separates terms.
_TERMS = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits, with A-Z in lower case, and of other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


def term_statistics(docs: DataFrame) -> DataFrame:
    """(term, documents, occurrences) over all documents; the null term counts documents with any term, and all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, n_terms = Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                found = terms(text.as_py())
                holding.update(set(found))
                n_docs, n_terms = n_docs + bool(found), n_terms + len(found)
            if len(holding) > COUNTED_TERMS:
                yield _statistics(holding)
                holding = Counter()
        yield _statistics(holding)
        yield pa.RecordBatch.from_pydict({"term": pa.array([None], pa.string()), "documents": [n_docs], "occurrences": [n_terms]})

    counted = docs.select("text").mapInArrow(count, "term string, documents long, occurrences long")
    return counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def _statistics(holding: Counter) -> pa.RecordBatch:
    names = pa.array(list(holding), pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_pydict({"term": names, "documents": pa.array(list(holding.values()), pa.int64()), "occurrences": pa.nulls(len(holding), pa.int64())})


def weighted_queries(queries: DataFrame, statistics: DataFrame, n_docs: int) -> DataFrame:
    """(query_id, terms, weights) per different row of (query_id, text): its terms that documents hold, once each."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[t.decode("utf-8", "surrogatepass") for t in sorted(set(terms(text.as_py())))] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("text"), pa.array(found, pa.list_(pa.string()))], ["query_id", "text", "terms"])

    rows = queries.select("query_id", "text").distinct()
    split_rows = rows.mapInArrow(split, rows.schema.simpleString()[7:-1].replace(":", " ") + ", terms array<string>")
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("documents") + 1)))
    each = split_rows.select("query_id", "text", F.explode("terms").alias("term")).join(statistics.select("term", weight.alias("weight")), "term")
    return each.groupBy("query_id", "text").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")).drop("text")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` best documents (doc_id, text) of each query (query_id, text): query_id, rank, doc_id, score.

    A term's score grows with its occurrences and falls with the document's
    length; rare terms weigh more. Equal scores rank by ascending doc_id, rows
    without an id last. Only scores above 0 count, so null and empty texts match
    nothing. Rows of queries that repeat exactly count once; different texts of
    one id are ranked together. Other columns play no part.
    """
    statistics = materialize(term_statistics(docs), "term-statistics")
    totals = statistics.where("term IS NULL").first()
    n_docs, n_terms = (totals["documents"], totals["occurrences"]) if totals else (0, 0)
    stored = materialize(weighted_queries(queries, statistics.where("term IS NOT NULL"), n_docs), "weighted-queries")
    blocks = sorted(stored.inputFiles())
    id_type = stored.schema["query_id"].dataType.simpleString()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[tuple[str, int, int], int] = {}  # the k-th best score that a query has reached in this task
        for batch in batches:
            counts = [Counter(terms(t.as_py())) for t in batch.column("text")]
            length = np.fromiter((c.total() for c in counts), np.int64, len(counts))
            share = 100 - LENGTH_SHARE + LENGTH_SHARE * length * n_docs // max(n_terms, 1)
            for path in blocks:
                for number, block in enumerate(_query_blocks(path)):
                    documents = _Documents(counts, LENGTH_WEIGHT * share, block.column("terms"))
                    ids = block.column("query_id")
                    for row, (words, weights) in enumerate(zip(block.column("terms"), block.column("weights"), strict=True)):
                        key = (path, number, row)
                        found, scores = documents.best(words.as_py(), np.array(weights.as_py(), np.int64), top, least.get(key, 1))
                        if len(found) >= top:
                            least[key] = max(least.get(key, 1), int(scores.min()))
                        if len(found):
                            query = pa.array([ids[row].as_py()] * len(found), ids.type)
                            yield pa.RecordBatch.from_arrays([query, batch.column("doc_id").take(pa.array(found)).cast(pa.int64()), pa.array(scores)], ["query_id", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(answer, f"query_id {id_type}, doc_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "doc_id", "score")


@functools.lru_cache(maxsize=4)
def _query_blocks(path: str) -> list[pa.RecordBatch]:
    with files.open_input(path) as source:
        return pq.read_table(source).to_batches(max_chunksize=QUERY_BLOCK)


class _Documents:
    """Some documents with the bitmaps and scores of the terms of a block of queries."""

    def __init__(self, counts: list[Counter], length_part: np.ndarray, query_terms: pa.ListArray):
        self.size = len(counts)
        wanted = {t.encode("utf-8", "surrogatepass") for t in query_terms.flatten().unique().to_pylist()}
        self.number: dict[bytes, int] = {}
        doc, term, occurrences = [], [], []
        for i, count in enumerate(counts):
            for t in count.keys() & wanted:
                doc.append(i)
                term.append(self.number.setdefault(t, len(self.number)))
                occurrences.append(count[t])
        doc, term, occurrences = (np.array(a, np.int64) for a in (doc, term, occurrences))
        impact = 1_000_000_000 * occurrences // (1000 * occurrences + length_part[doc])
        place = term * self.size + doc
        order = np.argsort(place)
        self.places, self.impacts = np.append(place[order], -1), np.append(impact[order], 0)
        self.highest = np.zeros(len(self.number), np.int64)
        np.maximum.at(self.highest, term, impact)
        self.bitmaps = np.zeros((len(self.number), -(-self.size // 8)), np.uint8)
        np.bitwise_or.at(self.bitmaps, (term, doc >> 3), (128 >> (doc & 7)).astype(np.uint8))

    def best(self, words: list[str], weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Every document that may be among the `top` best of one query with a score of `least` or more, and the scores."""
        numbers = np.array([self.number.get(w.encode("utf-8", "surrogatepass"), -1) for w in words], np.int64)
        numbers, weights = numbers[numbers >= 0], weights[numbers >= 0]
        if not len(numbers):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # From a bitmap per term to a mask per document, then one group per different mask.
        masks = np.packbits(np.unpackbits(self.bitmaps[numbers], axis=1, count=self.size), axis=0).T
        masks = np.ascontiguousarray(np.pad(masks, ((0, 0), (0, -masks.shape[1] % 8)))).view(np.uint64)
        group = masks[:, 0]
        for column in masks.T[1:]:
            group = np.unique(group, return_inverse=True)[1].astype(np.uint64) << np.uint64(32) | np.unique(column, return_inverse=True)[1].astype(np.uint64)
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
        matched = np.unpackbits(masks[first].view(np.uint8), axis=1, count=len(numbers))
        bounds = matched @ (weights * self.highest[numbers])

        by_bound = np.argsort(-bounds[group], kind="stable")
        falling = -bounds[group][by_bound]
        found, scores, at = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while at < (reachable := int(np.searchsorted(falling, -least, side="right"))):
            some = by_bound[at : min(reachable, 2 * at + 4 * top)]
            place = numbers[:, None] * self.size + some
            index = np.searchsorted(self.places[:-1], place)
            impact = np.where(self.places[index] == place, self.impacts[index], 0)
            found, scores = np.concatenate([found, some]), np.concatenate([scores, weights @ impact])
            at += len(some)
            if len(scores) >= top:
                least = max(least, int(np.partition(scores, -top)[-top]))
                found, scores = found[scores >= least], scores[scores >= least]
        return found[scores >= least], scores[scores >= least]


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    items = read_table(spark, root, "benchmark").withColumnRenamed("item_id", "query_id")
    return search(read_table(spark, root, "documents"), items).withColumnRenamed("query_id", "item_id")
