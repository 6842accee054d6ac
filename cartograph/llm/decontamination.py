"""Find benchmark items inside documents, edits included.

An item of error budget k is cut into k + 1 pieces. At most k edits leave at
least one piece untouched, so exact piece hits find every place where the item
can stand. Myers' bit-parallel distance then measures the item against the text
around its hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cartograph.sources.tables import read_table

# Edits allowed for each character of an item.
ERROR_RATE = 0.05
# Characters of benchmark text searched in one pass over the documents; a larger benchmark takes more passes.
PASS_CHARS = 2_000_000
WORDS = regex.compile(r"\w+")
MATCHES = "doc_id long, item_id long, edits int, budget int"


def normalized(text: str | None) -> str:
    """The words in lower case with a blank around each: case, marks and white space don't count."""
    return f" {' '.join(WORDS.findall((text or '').lower()))} "


def least_edits(item: str, text: str) -> int:
    """The smallest edit distance between `item` and any part of `text` (Myers' algorithm)."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    last, mask = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, distance = mask, 0, len(item)
    best = distance
    for c in text:
        equal = places.get(c, 0)
        across = ((equal & up) + up ^ up) | equal | down
        right_up, right_down = down | ~(across | up) & mask, up & across
        distance += bool(right_up & last) - bool(right_down & last)
        best = min(best, distance)
        right_up, right_down = right_up << 1 & mask, right_down << 1 & mask
        vertical = equal | down
        up, down = right_down | ~(vertical | right_up) & mask, right_up & vertical
    return best


class Matcher:
    """Searches texts for a set of items (id, normalized text)."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.items = [(item_id, text, int(len(text) * error_rate)) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.pieces.add_word(piece, where)
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item id, edits, budget) of each item that stands in the text within its budget."""
        text = normalized(text)
        starts: dict[int, list[int]] = {}
        for end, where in self.pieces.iter(text) if len(self.pieces) else ():
            for number, offset in where:
                starts.setdefault(number, []).append(end + 1 - offset)
        found = []
        for number, at in starts.items():
            item_id, item, budget = self.items[number]
            edits = 0 if item in text else min(least_edits(item, text[a:b]) for a, b in _windows(sorted(at), len(item), budget))
            if edits <= budget:
                found.append((item_id, edits, budget))
        return found


def _windows(starts: list[int], length: int, budget: int) -> Iterator[tuple[int, int]]:
    """The stretches of text in which an item with these likely starts can stand; overlapping ones are merged."""
    begin, end = None, None
    for start in starts:
        a, b = max(0, start - budget), start + length + budget
        if begin is None:
            begin, end = a, b
        elif a <= end:
            end = b
        else:
            yield begin, end
            begin, end = a, b
    yield begin, end


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, edits, budget) for every document and benchmark item that it holds within the budget.

    Works on whole texts. Null texts and items without words match nothing;
    repeated rows are matched each for itself. The benchmark is searched in
    parts of bounded size, so its size only adds passes.
    """

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, error_rate)
            schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("budget", pa.int32())])
            for batch in batches:
                rows = [(i.as_py(), *m) for i, t in zip(*batch.columns, strict=True) for m in matcher.find(t.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * 4, schema, strict=True)], schema=schema)

        return docs.select("doc_id", "text").mapInArrow(match, MATCHES)

    return reduce(DataFrame.unionAll, map(search, _parts(benchmark)))


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The normalized items in parts for one pass each; a single empty part if there are none."""
    part, chars, first = [], 0, True
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if (text := normalized(row.text)).strip():
            part.append((row.item_id, text))
            chars += len(text)
        if chars >= PASS_CHARS:
            yield part
            part, chars, first = [], 0, False
    if part or first:
        yield part


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; each row is judged by its own text."""

    def without(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, ERROR_RATE)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.find(t.as_py()) for t in batch.column("text")], pa.bool_()))

        return docs.mapInArrow(clean, docs.schema)

    return reduce(without, _parts(benchmark), docs)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of document and benchmark item found in it."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
