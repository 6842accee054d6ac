"""Score texts with a hierarchical Pitman-Yor language model of word pairs.

Every word is a restaurant for the words that follow it, and all these context
restaurants share one parent, the restaurant of single words. A pair's customers
are its occurrences; each of its tables sends one customer to the parent. How
many tables there are is sampled by Gibbs, and texts are scored with predictive
probabilities averaged over the samples.

Restaurants don't fit in one place, and neither do the words of all texts. Texts
are stored in chunks of word numbers. A chunk asks for each different word or
pair once, so a very common one costs as many rows as there are chunks; requests
meet in ranges of 64-bit hashes, where counts are added up and tables sampled,
and the answers go back to the chunks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm import files
from cartograph.session import materialize, scratch_folder
from cartograph.sources.tables import read_table

# Discount and concentration of the context restaurants and of their parent.
DISCOUNT, CONCENTRATION = 0.8, 1.0
PARENT_DISCOUNT, PARENT_CONCENTRATION = 0.7, 1.0
# Sweeps before the first sample, and samples that predictions are averaged over.
BURN_IN, SAMPLES, SEED = 2, 4, 11
# Tokens that a chunk and that a range of hashes hold, about.
CHUNK_TOKENS = 3_000_000
RANGE_TOKENS = 2_000_000
# No word holds a line break, so it can stand for the end of a text, and for what is before its first word.
END = b"\n"

_REQUEST = "chunk string, part int, n int, keys binary, data binary"
_ANSWER = "chunk string, part int, n int, data binary"


def sample_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables per dish (row) and sample (column), given its customers and the weight of opening a new table.

    A sweep seats a dish's customers anew, one after the other, or in groups of
    an eighth of those seated. It replaces the earlier seating by the rule of
    Metropolis and Hastings, so that the chain has the true distribution.
    """
    tables = np.repeat(np.minimum(customers, 1.0)[:, None], SAMPLES, axis=1)
    shared = np.flatnonzero(customers > 1)
    shared = shared[np.argsort(-customers[shared], kind="stable")]
    total, weight = customers[shared], np.maximum(opening[shared], 1e-12)
    current, current_log = np.ones(len(shared)), np.full(len(shared), -np.inf)
    for sweep in range(BURN_IN + SAMPLES):
        opened, log, seated, left = np.ones(len(shared)), np.zeros(len(shared)), 1, len(shared)
        while left := int(np.searchsorted(-total[:left], -seated, side="left")):
            some = np.minimum(max(1, seated // 8), total[:left] - seated).astype(np.int64)
            all_weights = weight[:left] + seated - discount * opened[:left]
            log[:left] += some * np.log(all_weights)
            opened[:left] += rng.binomial(some, np.minimum(weight[:left] / all_weights, 1.0))
            seated += max(1, seated // 8)
        taken = np.log(rng.random(len(shared))) < log - current_log
        current, current_log = np.where(taken, opened, current), np.where(taken, log, current_log)
        if sweep >= BURN_IN:
            tables[shared, sweep - BURN_IN] = current
    return tables


def expected_tables(customers: np.ndarray) -> np.ndarray:
    """Tables that a context restaurant is expected to have before anything is known of its dishes: where sampling starts."""
    scale = math.gamma(CONCENTRATION + 1) / math.gamma(CONCENTRATION + DISCOUNT) / DISCOUNT
    return np.minimum(customers, scale * customers**DISCOUNT)


class _Chunk:
    """Texts as numbers of their different words, with pairs of neighbours derived from them."""

    def __init__(self, path: str):
        self.path = path
        with files.open_input(path) as source:
            row = pa.ipc.open_stream(source).read_all().to_pylist()[0]
        self.doc_ids, self.lengths, self.learn = (np.array(row[c], t) for c, t in (("doc_ids", object), ("lengths", np.int64), ("learn", bool)))
        self.hashes = _expand(row["hashes"], row["n_words"])[:, 0]
        self.tokens = _expand(row["tokens"], int(self.lengths.sum()))[:, 0].astype(np.int64)
        self.learned = np.repeat(self.learn, self.lengths)
        self.word_order = np.argsort(self.hashes)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the different pairs, their first and second words, and the pair of every token."""
        before = np.concatenate([[0], self.tokens[:-1]])
        before[np.cumsum(self.lengths) - self.lengths] = 0  # number 0 is the end, which also stands before a text
        _, first, pair = np.unique(before * len(self.hashes) + self.tokens, return_index=True, return_inverse=True)
        a, b = before[first], self.tokens[first]
        keys = (self.hashes[a] * np.uint64(0x9E3779B97F4A7C15)) ^ (self.hashes[b] + (self.hashes[a] >> np.uint64(29)))
        order = np.argsort(keys)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return keys[order], a[order], b[order], place[pair]

    def by_word(self, answers: np.ndarray) -> np.ndarray:
        """Answers in the order of hashes, as rows by word number."""
        rows = np.empty_like(answers)
        rows[self.word_order] = answers
        return rows


def store_chunks(docs: DataFrame, folder: str) -> DataFrame:
    """Write (doc_id, text, learn) in chunks of word numbers; return each file's path and its number of tokens to learn from."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = _new_chunk(), 0
        for batch in batches:
            for doc_id, text, learn in zip(*(batch.column(c) for c in ("doc_id", "text", "learn")), strict=True):
                number, tokens, ids, learns = waiting
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
                tokens.append(np.fromiter(map(number.__getitem__, [*words, END]), np.uint32, len(words) + 1))
                ids.append(doc_id.as_py())
                learns.append(bool(learn.as_py()))
                size += len(words) + 1
                if size > CHUNK_TOKENS:
                    yield _write_chunk(folder, *waiting)
                    waiting, size = _new_chunk(), 0
        if waiting[1]:
            yield _write_chunk(folder, *waiting)

    return docs.select("doc_id", "text", "learn").mapInArrow(write, "path string, tokens long, learned long")


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text, learn): n_tokens, n_known, train_tokens, base_score and score.

    Words are runs without ASCII white space, with A-Z in lower case; an end
    token closes each text, so a null or empty text holds that alone. The model
    learns from all rows whose `learn` is true and scores every row. Scores are
    log10 probabilities of the whole text: base_score of single words with one
    added to each count, score of the model. Words that never occur where it
    learns share the place of one word. Rows with null or repeated ids each keep
    their row; other columns play no part.
    """
    spark = docs.sparkSession
    chunks = materialize(store_chunks(docs, scratch_folder(spark, "word-chunks")), "word-chunks")
    tokens, learned = chunks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()
    parts = max(1, -(-tokens // RANGE_TOKENS))

    # Words: how often each occurs where the model learns.
    def ask_words(chunk: _Chunk, nothing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.bincount(chunk.tokens[chunk.learned], minlength=len(chunk.hashes)).astype(np.float64)
        return chunk.hashes[chunk.word_order], counts[chunk.word_order, None]

    def count_words(sums: np.ndarray, first: np.ndarray, part: int) -> tuple[np.ndarray, list[float]]:
        return sums, [np.count_nonzero(sums)]

    unasked = chunks.select(F.col("path").alias("chunk"), F.lit(0).alias("part"), F.lit(0).alias("n"), F.lit(_squeeze(np.zeros(0))).alias("data"))
    counts = materialize(_answer(_ask({"nothing": unasked}, ask_words, parts), count_words), "word-counts")
    (vocabulary,) = _totals(counts, 1)

    # Pairs: customers of the context restaurants, whose tables are sampled.
    def base(count: np.ndarray) -> np.ndarray:
        return (count + 1) / (learned + vocabulary + 1)

    def ask_pairs(chunk: _Chunk, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, a, b, pair = chunk.pairs()
        count = chunk.by_word(counts)[:, 0]
        opening = (CONCENTRATION + DISCOUNT * expected_tables(count[a])) * base(count[b])
        here = np.bincount(pair[chunk.learned], minlength=len(keys))
        # Both are rounded alike in every chunk; half precision is enough for a weight and takes little room.
        return keys, np.stack([here, np.where(here > 0, np.log2(opening), 0).astype(np.float16)], axis=1).astype(np.float32)

    def seat_pairs(sums: np.ndarray, largest: np.ndarray, part: int) -> tuple[np.ndarray, list[float]]:
        tables = sample_tables(sums[:, 0], np.exp2(largest[:, 1]), DISCOUNT, np.random.default_rng([SEED, part]))
        return np.hstack([sums[:, :1] - DISCOUNT * tables.mean(axis=1, keepdims=True), tables]).astype(np.float32), []

    asked = _ask({"words": counts}, ask_pairs, parts)
    seats = materialize(_answer(asked, seat_pairs, once=1), "pair-tables")

    # The parent: every table of a context restaurant is a customer there.
    def ask_tables(chunk: _Chunk, seats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, a, b, _ = chunk.pairs()
        tables = [np.bincount(side, weights=seats[:, 1 + s], minlength=len(chunk.hashes)) for side in (a, b) for s in range(SAMPLES)]
        return chunk.hashes[chunk.word_order], np.stack(tables, axis=1)[chunk.word_order]

    def seat_words(sums: np.ndarray, largest: np.ndarray, part: int) -> tuple[np.ndarray, list[float]]:
        opening = np.full(len(sums), (PARENT_CONCENTRATION + PARENT_DISCOUNT * vocabulary) / (vocabulary + 1))
        rng, customers = np.random.default_rng([SEED, part, 1]), sums[:, SAMPLES:]
        tables = np.stack([sample_tables(customers[:, s], opening, PARENT_DISCOUNT, rng)[:, -1] for s in range(SAMPLES)], axis=1)
        return np.hstack([sums[:, :SAMPLES], customers - PARENT_DISCOUNT * tables]), [*customers.sum(axis=0), *tables.sum(axis=0)]

    parents = materialize(_answer(_ask({"pairs": seats}, ask_tables, parts), seat_words), "word-tables")
    totals = np.array(_totals(parents, 2 * SAMPLES))
    customers, tables = totals[:SAMPLES], totals[SAMPLES:]
    unseen = (PARENT_CONCENTRATION + PARENT_DISCOUNT * tables) / (vocabulary + 1)

    def score(chunk: _Chunk, words: np.ndarray, pairs: np.ndarray, parent: np.ndarray) -> pa.Table:
        _, a, b, pair = chunk.pairs()
        count, parent = chunk.by_word(words)[:, 0], chunk.by_word(parent)
        word = (parent[:, SAMPLES:] + unseen) / (PARENT_CONCENTRATION + customers)
        probability = pairs[:, 0].astype(np.float64)
        for s in range(SAMPLES):
            probability += (CONCENTRATION + DISCOUNT * parent[a, s]) * word[b, s] / SAMPLES
        probability /= CONCENTRATION + count[a]
        starts = np.cumsum(chunk.lengths) - chunk.lengths
        per_token = [count[chunk.tokens] > 0, np.log10(base(count))[chunk.tokens], np.log10(probability)[pair]]
        known, base_score, model = (np.add.reduceat(v.astype(np.float64), starts) for v in per_token)
        columns = [pa.array(chunk.doc_ids.tolist(), pa.int64()), pa.array(chunk.learn), pa.array(chunk.lengths), pa.array(known.astype(np.int64))]
        return pa.table([*columns, pa.array(np.full(len(starts), learned)), pa.array(base_score), pa.array(model)], _SCORES)

    return _by_chunk({"words": counts, "pairs": seats, "parent": parents}, score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


_SCORES = ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model that learns from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(read_table(spark, root, "documents").withColumn("learn", ~held_out))
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), *_SCORES[2:])


def _new_chunk() -> tuple[dict, list, list, list]:
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    number[END]
    return number, [], [], []


def _write_chunk(folder: str, number: dict, tokens: list, doc_ids: list, learn: list) -> pa.RecordBatch:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    row = {"doc_ids": doc_ids, "lengths": lengths.tolist(), "learn": learn, "n_words": len(number), "hashes": _squeeze(hashes), "tokens": _squeeze(np.concatenate(tokens))}
    batch = pa.RecordBatch.from_pylist([row], pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())), ("n_words", pa.int64()), ("hashes", pa.binary()), ("tokens", pa.binary())]))
    path, out = files.create(folder, ".words")
    with out, pa.ipc.new_stream(out, batch.schema) as stream:
        stream.write_batch(batch)
    return pa.RecordBatch.from_pydict({"path": [path], "tokens": [int(lengths.sum())], "learned": [int(lengths[np.array(learn)].sum())]})


def _ask(answers: dict[str, DataFrame], ask: Callable, parts: int) -> DataFrame:
    """Requests of every chunk, given the answers to earlier ones: sorted keys with values, cut by ranges of hashes."""
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def of_chunk(chunk: _Chunk, *given: np.ndarray) -> pa.Table:
        keys, values = ask(chunk, *given)
        stops = np.searchsorted(keys, bounds).tolist()
        cuts = [(p, a, b) for p, (a, b) in enumerate(zip([0, *stops], [*stops, len(keys)], strict=True)) if a < b]
        rows = [{"chunk": chunk.path, "part": p, "n": b - a, "keys": _squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), "data": _squeeze(values[a:b])} for p, a, b in cuts]
        return pa.Table.from_pylist(rows, pa.schema([("chunk", pa.string()), ("part", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("data", pa.binary())]))

    return _by_chunk(answers, of_chunk, _REQUEST)


def _by_chunk(answers: dict[str, DataFrame], work: Callable, schema: str) -> DataFrame:
    """Run `work` on every chunk and the answers it got, by kind, in the order of its keys."""
    kinds = list(answers)
    rows = [df.where("chunk IS NOT NULL").withColumn("kind", F.lit(kind)) for kind, df in answers.items()]
    together = rows[0]
    for more in rows[1:]:
        together = together.unionAll(more)

    def run(table: pa.Table) -> pa.Table:
        found = sorted(table.to_pylist(), key=lambda r: r["part"])
        given = [np.concatenate([_expand(r["data"], r["n"]) for r in found if r["kind"] == kind]) for kind in kinds]
        return work(_Chunk(found[0]["chunk"]), *given)

    return together.groupBy("chunk").applyInArrow(run, schema)


def _answer(asked: DataFrame, answer: Callable, once: int | None = None) -> DataFrame:
    """Add up what all chunks ask for each key of a range, and send every chunk its answers.

    A row without a chunk holds the range's totals. Columns from `once` on go to
    one of the chunks only, so that they can be added up there.
    """

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = np.concatenate([np.cumsum(_expand(r["keys"], r["n"])[:, 0], dtype=np.uint64) for r in rows])
        values = np.concatenate([_expand(r["data"], r["n"]) for r in rows])
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        sums = np.stack([np.bincount(place, weights=v) for v in values.T], axis=1)
        largest = np.full(sums.shape, -np.inf)
        np.maximum.at(largest, place, np.where(values[:, :1] > 0, values, -np.inf))
        answers, totals = answer(sums, largest, rows[0]["part"])
        given = answers[place]
        if once is not None:
            owner = np.zeros(len(place), bool)
            owner[first] = True
            given[~owner, once:] = 0
        stops = np.cumsum([r["n"] for r in rows]).tolist()
        back = [{"chunk": r["chunk"], "part": r["part"], "n": r["n"], "data": _squeeze(given[end - r["n"] : end])} for r, end in zip(rows, stops, strict=True)]
        back.append({"chunk": None, "part": rows[0]["part"], "n": len(totals), "data": _squeeze(np.array(totals, np.float64))})
        return pa.Table.from_pylist(back, pa.schema([("chunk", pa.string()), ("part", pa.int32()), ("n", pa.int32()), ("data", pa.binary())]))

    return asked.groupBy("part").applyInArrow(merge, _ANSWER)


def _totals(answers: DataFrame, n: int) -> list[float]:
    """Totals over all ranges: a few numbers from each."""
    rows = answers.where("chunk IS NULL").select("n", "data").collect()
    return np.sum([np.zeros(n)] + [_expand(r["data"], r["n"])[:, 0] for r in rows], axis=0).tolist()


def _squeeze(values: np.ndarray) -> bytes:
    """Compress rows of numbers, byte by byte: the first bytes of most numbers are alike."""
    columns = values.shape[1] if values.ndim > 1 else 1
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), columns * values.itemsize).T)
    return values.dtype.str.encode() + bytes([columns]) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _expand(squeezed: bytes, n: int) -> np.ndarray:
    """The `n` rows that were compressed, with an axis of columns."""
    kind, columns = np.dtype(squeezed[:3].decode()), squeezed[3]
    width = columns * kind.itemsize
    planes = np.frombuffer(pa.decompress(squeezed[4:], n * width, "zstd"), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind).reshape(n, columns)
