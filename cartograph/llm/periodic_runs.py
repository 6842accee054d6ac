"""Find stretches of text that repeat themselves over and over, and cut them to one period.

A run is a stretch of words with smallest period q, at least `MIN_PERIODS`
periods and `MIN_WORDS` words long, that can't be extended. Its first word s and
the word a period later start a maximal pair: two places with the same words
after them, for as long as the run lasts, and with different words before them.
So runs are found by listing maximal pairs from the LCP-interval tree of a
text's suffixes, from the deepest interval upwards: where two children meet,
their places are compared by the class of the word to their left. Places at most
a third of the shared words apart form an arithmetic series, so only neighbours
can belong to a run, and each class list is kept in the order of the places.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MIN_WORDS = 6
MIN_PERIODS = 4
# Words shared by the two places of any run's pair, at least.
MIN_SHARED = MIN_WORDS - 1
# Words that a task works on at a time; a longer text stands alone.
CHUNK_WORDS = 1_000_000
RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that share four words or more with another place, in the order of their suffixes, and those words' number.

    Prefix doubling: places are ranked by 1, 2, 4, ... words, and only those
    with equals go on. `shared` counts the words a place has in common with the
    place before it.
    """
    n = len(words)
    rank, left, old, k = np.full(n + 1, -1), np.arange(n), np.zeros(n, np.int64), 0
    second, repeated = words.astype(np.int64), None
    while len(left):
        key = old * (n + 1) + second + 1
        order = np.argsort(key, kind="stable")
        left, old, key = left[order], old[order], key[order]
        index = np.arange(len(left))
        new_old, new_key = (np.concatenate([[True], a[1:] != a[:-1]]) for a in (old, key))
        group = np.maximum.accumulate(np.where(new_key, index, 0))
        rank[left] = old + group - np.maximum.accumulate(np.where(new_old, index, 0))
        alone = new_key & np.append(new_key[1:], True)
        left = left[~alone]
        k = 2 * k or 1
        if k == 4:
            repeated = left
        old, second = rank[left], rank[np.minimum(left + k, n)]
    if repeated is None or not len(repeated):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = repeated[np.argsort(rank[repeated], kind="stable")]
    return places, _shared_words(words, places)


def _shared_words(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Words in common with the place before, counted in text order: the next place shares one less at least."""
    text = words.tolist() + [-1]
    before = np.full(len(words), -1)
    before[places[1:]] = places[:-1]
    in_order = np.sort(places)
    counts, shared, last = [], 0, -2
    for i, j in zip(in_order.tolist(), before[in_order].tolist(), strict=True):
        shared = shared - 1 if i == last + 1 and shared > 4 else 0
        if j >= 0:
            while text[i + shared] == text[j + shared]:
                shared += 1
        counts.append(shared)
        last = i
    by_place = np.zeros(len(words), np.int64)
    by_place[in_order] = counts
    return by_place[places]


def find_runs(words: np.ndarray, left_class: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run of a word sequence, by start, then period.

    `left_class` holds the class of the word before each place; a place with
    none has a class of its own.
    """
    places, shared = repeated_suffixes(words)
    found: dict[tuple[int, int], int] = {}
    left = left_class.tolist()

    def pair(i: int, j: int, depth: int) -> None:
        period = j - i
        if (MIN_PERIODS - 1) * period <= depth and period + depth >= MIN_WORDS and left[i] != left[j]:
            found[i, j + depth] = min(period, found.get((i, j + depth), period))

    def join(a: list[int], b: list[int], depth: int) -> list[int]:
        """Unite the places of two children of an interval, the smaller into the larger, comparing neighbours."""
        few, many = (a, b) if len(a) < len(b) else (b, a)
        for i in few:
            at = bisect_left(many, i)
            if at:
                pair(many[at - 1], i, depth)
            if at < len(many):
                pair(i, many[at], depth)
        if len(few) * 8 > len(many):
            return sorted(many + few)
        for i in few:
            insort(many, i)
        return many

    open_: list[tuple[int, list[int]]] = []  # intervals from the root down: shared words and places so far
    child: list[int] = []
    for place, depth in zip([*places.tolist(), -1], [*shared.tolist(), 0], strict=True):
        while open_ and open_[-1][0] > depth:
            child = join(open_[-1][1], child, open_.pop()[0])
        if depth >= MIN_SHARED:
            if open_ and open_[-1][0] == depth:
                child = join(open_.pop()[1], child, depth)
            open_.append((depth, child))
        child = [place]
    return sorted((start, end, period) for (start, end), period in found.items())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text, runs) of each row: its runs, and its text with every run cut to its first period.

    Words are runs of characters other than ASCII white space, numbered from 0,
    and joined by one space in the new text. A null or empty text has no words.
    Rows with null or repeated ids each give a row; other columns play no part.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
            n_words = pc.list_value_length(split).to_numpy()
            ends = np.cumsum(n_words)
            at = 0
            while at < len(split):
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_WORDS, side="right")))
                text, runs = _collapse(split.slice(at, stop - at))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, stop - at).cast(pa.int64()), text, runs], ["doc_id", "text", "runs"])
                at = stop

    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id long, text string, runs {RUNS}")


def _collapse(split: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Collapsed texts and runs of some texts split into words."""
    flat, doc = split.flatten(), np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    some = pc.not_equal(flat, "")  # white space at an end of a text splits off an empty word
    flat, doc = flat.filter(some), doc[some.to_numpy(zero_copy_only=False)]
    first = np.searchsorted(doc, np.arange(len(split) + 1))
    coded = flat.dictionary_encode()
    # A word of one text never equals one of another, so that no suffix runs on into the next text.
    words = doc * max(len(coded.dictionary), 1) + coded.indices.to_numpy()
    words = np.unique(words, return_inverse=True)[1]
    left = np.concatenate([[-1], words[:-1]])
    left[first[:-1][first[:-1] < len(words)]] = -1
    runs = np.array(find_runs(words, left), np.int64).reshape(-1, 3)

    starts, stops, periods = runs.T
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, starts + periods, 1)
    np.add.at(inside, stops, -1)
    kept = np.cumsum(inside[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[first]
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat.filter(pa.array(kept))), " ")

    of_doc = doc[starts]
    values = pa.StructArray.from_arrays([pa.array(starts - first[of_doc]), pa.array(stops - starts), pa.array(periods)], fields=list(_RUN))
    return text, pa.ListArray.from_arrays(pa.array(np.searchsorted(of_doc, np.arange(len(split) + 1)), pa.int32()), values)
