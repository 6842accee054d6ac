"""Tokenize documents into compact binary shards and read token ids back.

Every task writes one shard: Simple-8b words, then a footer with the words per
block, the escaped ids and the document table (id and number of tokens). A
manifest lists the shards of successful tasks with their token counts, so files
that a lost or repeated task left behind are never read.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.llm import files
from cartograph.llm.simple8b import BLOCK, pack, unpack
from cartograph.session import materialize, scratch_folder
from cartograph.sources.tables import read_table

MAGIC = b"TOKENS8B"
SUFFIX = ".tokens"
MANIFEST = "shard int, path string, n_docs long, n_tokens long"
# Words whose ids a task remembers, and ids packed or unpacked at a time: both only bound memory.
REMEMBERED_WORDS = 1_000_000
CHUNK = 2048 * BLOCK


class WordEncoder:
    """Encode texts word by word, remembering the ids of words seen before.

    Right for tokenizers that lower-case texts and drop white space: there the
    ids of a text are those of its words in order. Its split pattern names the
    pieces of a word, and a suffix marks the last id of a piece. Texts that hold
    an added token such as <|endoftext|>, in any case, are encoded whole. An end
    id closes each text.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer, normalizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer_json), end_id
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.tokenizer.normalizer = normalizers.Sequence([])
        config = json.loads(tokenizer_json)
        self.pieces = regex.compile(next(p["pattern"]["Regex"] for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")).findall
        vocabulary = config["model"]["vocab"]
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_piece[[i for token, i in vocabulary.items() if token.endswith(config["model"]["end_of_word_suffix"])]] = True
        self.added = "|".join(regex.escape(t["content"].lower()) for t in config.get("added_tokens", []))
        self.forget()

    def forget(self) -> None:
        self.numbers = {"": 0}  # white space at an end of a text splits off an empty word, which has no ids
        self.ids, self.first, self.length = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many belong to each text; `texts` holds no nulls."""
        lower = pc.ascii_lower(texts)
        special = pc.match_substring_regex(lower, self.added) if self.added else None
        if special is None or not pc.any(special).as_py():
            return self._encode_words(lower)
        ids, counts = self._encode_words(pc.if_else(special, "", lower))
        rows = np.flatnonzero(special.to_numpy(zero_copy_only=False))
        parts = [np.array(self.whole.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32) for i in rows]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ids = np.insert(ids, np.repeat(np.cumsum(counts)[rows] - 1, lengths), np.concatenate(parts))
        counts[rows] += lengths
        return ids, counts

    def _encode_words(self, lower: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(lower)
        words = pc.dictionary_encode(split.flatten())
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.numbers) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        if new := [w for w in distinct if w not in self.numbers]:
            self._learn(new)
        known = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        at = known[words.indices.to_numpy()]
        length = self.length[at]
        stops = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(stops[-1]) + np.repeat(self.first[at] - stops[:-1], length)]
        ends = stops[np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.insert(ids, ends, self.end_id), np.diff(ends, prepend=0) + 1

    def _learn(self, words: list[str]) -> None:
        all_ids, lengths = [self.ids], [self.length]
        for at in range(0, len(words), 1000):  # one call for many words; each has a known number of pieces
            text = " ".join(words[at : at + 1000])
            plain, some = text.split() == words[at : at + 1000], self.normalize(text).split(" ")
            ids = self._ids(" ".join(some))
            pieces = np.cumsum([len(self.pieces(w)) for w in some])
            ends = np.flatnonzero(self.ends_piece[ids]) + 1
            if plain and len(ends) == pieces[-1]:
                all_ids.append(ids)
                lengths.append(np.diff(np.concatenate([[0], ends])[pieces], prepend=0))
            else:  # odd characters, such as other kinds of white space within a word
                parts = [self._ids(self.normalize(w)) for w in words[at : at + 1000]]
                all_ids += parts
                lengths.append(np.fromiter(map(len, parts), np.int64, len(parts)))
        self.ids, self.length = np.concatenate(all_ids), np.concatenate(lengths)
        self.first = np.cumsum(self.length) - self.length
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words)), strict=True))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """The encoder of this worker process, which later tasks use again."""
    return WordEncoder(tokenizer_json, end_id)


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, ordered: bool = True) -> DataFrame:
    """Tokenize (doc_id, text) into shards under `folder`; return the manifest.

    With `ordered`, ids follow ascending doc_id over all shards (null ids
    first, repeated ids by text); else each partition keeps its order. A null
    or empty text holds the end id alone. Other columns play no part.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if ordered:
        docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer_json, end_id), None
        for batch in batches:
            shard = shard or _ShardWriter(folder)
            for part in _small_parts(batch):
                ids, counts = encoder.encode(part.column("text"))
                shard.add(part.column("doc_id"), counts, ids)
        if shard:
            path, n_docs, n_tokens = shard.close()
            row = {"shard": TaskContext.get().partitionId(), "path": path, "n_docs": n_docs, "n_tokens": n_tokens}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    return materialize(docs.mapInArrow(write, MANIFEST), "token-manifest")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Per document of the shards: doc_id, start (ids before it in all shards), n_tokens and the ids themselves."""
    return _read(manifest, "ids array<long>", pa.list_(pa.int64()), lambda ids: ids.astype(np.int64))


def token_checksums(manifest: DataFrame) -> DataFrame:
    """Per document: doc_id, start, n_tokens and the crc32 of its ids as little-endian 32-bit integers."""
    return _read(manifest, "ids_crc32 long", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(manifest: DataFrame, column: str, kind: pa.DataType, of_ids) -> DataFrame:
    # One row per shard: the running total is small whatever the shards hold.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = manifest.select("path", F.coalesce(before, F.lit(0)).alias("base"))
    id_field = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), (column.split()[0], kind)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for doc_ids, counts, ids in _read_shard(path):
                    ends = np.cumsum(counts)
                    values = [of_ids(ids[e - n : e]) for e, n in zip(ends, counts, strict=True)]
                    columns = [doc_ids.cast(pa.int64()), pa.array(start + ends - counts), pa.array(counts), pa.array(values, kind)]
                    yield pa.RecordBatch.from_arrays(columns, schema=id_field)
                    start += int(ends[-1])

    # Each shard is a file: spread them one by one over the tasks.
    spread = shards.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, f"doc_id long, start long, n_tokens long, {column}")


class _ShardWriter:
    def __init__(self, folder: str):
        self.path, self.out = files.create(folder, SUFFIX)
        self.waiting, self.n_waiting = [], 0
        self.per_block, self.escapes, self.docs, self.n_tokens, self.n_escapes = [], [], [], 0, 0

    def add(self, doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> None:
        self.docs.append(pa.record_batch([doc_ids.cast(pa.int64()), pa.array(counts)], names=["doc_id", "n_tokens"]))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        if self.n_waiting >= CHUNK:
            self.flush(self.n_waiting // BLOCK * BLOCK)

    def flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for at in range(0, n, CHUNK):
            words, per_block, escapes = pack(ids[at : min(n, at + CHUNK)])
            escaped = (words >> np.uint64(60)) == 0
            words[escaped] += np.uint64(self.n_escapes)
            self.n_escapes += len(escapes)
            self.out.write(words.astype("<u8").tobytes())
            self.per_block.append(per_block)
            self.escapes.append(escapes)
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> tuple[str, int, int]:
        self.flush(self.n_waiting)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.docs[0].schema) as stream:
            for docs in self.docs:
                stream.write_batch(docs)
        parts = [np.concatenate(self.per_block or [np.zeros(0)]).astype("<u4").tobytes(), np.concatenate(self.escapes or [np.zeros(0)]).astype("<u8").tobytes(), sink.getvalue().to_pybytes()]
        footer = json.dumps({"lengths": [len(p) for p in parts]}).encode()
        for part in (*parts, footer, len(footer).to_bytes(8, "little"), MAGIC):
            self.out.write(part)
        self.out.close()
        return self.path, sum(d.num_rows for d in self.docs), self.n_tokens


def _read_shard(path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (doc ids, token counts, ids) for runs of whole documents."""
    with files.open_input(path) as source:
        size = source.size()
        source.seek(size - 16)
        tail = source.read(16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a complete token shard")
        footer_size = int.from_bytes(tail[:8], "little")
        source.seek(size - 16 - footer_size)
        lengths = json.loads(source.read(footer_size))["lengths"]
        source.seek(size - 16 - footer_size - sum(lengths))
        per_block, escapes, docs = (source.read(n) for n in lengths)
        per_block, escapes = np.frombuffer(per_block, "<u4"), np.frombuffer(escapes, "<u8")
        source.seek(0)
        ready, block, step = np.zeros(0, np.uint64), 0, CHUNK // BLOCK
        for batch in pa.ipc.open_stream(docs):
            counts = batch.column("n_tokens").to_numpy()
            need, parts, have = int(counts.sum()), [ready], len(ready)
            while have < need:
                per = per_block[block : block + step]
                parts.append(unpack(np.frombuffer(source.read(8 * int(per.sum())), "<u8"), per, escapes))
                have, block = have + len(parts[-1]), block + step
            ids = np.concatenate(parts)
            yield batch.column("doc_id"), counts, ids[:need]
            ready = ids[need:]


def _small_parts(batch: pa.RecordBatch, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about `max_bytes` of text; a longer text stands alone."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + max_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize all documents in ascending doc_id order, store them, and return what the shards hold per document."""
    return token_checksums(_store(spark, read_table(spark, root, "documents"), ordered=True))


def tokenize_corpus(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Store the tokens of a prepared corpus in the order of its files; return its documents' places in the shards."""
    return token_checksums(_store(spark, docs, ordered=False))


def _store(spark: SparkSession, docs: DataFrame, ordered: bool) -> DataFrame:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        return write_tokens(docs, scratch_folder(spark, "tokens"), source.read(), end_id=2, ordered=ordered)
