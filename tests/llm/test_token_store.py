import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartograph.llm import token_store
from cartograph.llm.simple8b import BLOCK, pack, unpack
from cartograph.session import scratch_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, n_tokens long"
# Made-up texts: case, accents in both forms, marks, control characters and odd white space.
TEXTS = ["The THE the, it's!!", None, "", "  \n\t ", "Café Café", "a b \x1fc  d", "12 345 ...?! 'll", "\x01 \U0001f600 漢字", "x" * 5000, "word " * 3000]


@pytest.mark.parametrize("n", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 5000])
@pytest.mark.parametrize("top", [1, 2, 300, 49408, 2**32, 2**63])
def test_packing_returns_every_id(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64)
    ids[::3] //= 1000
    assert (unpack(*pack(ids))[:n] == ids).all()


def expected(texts):
    tokenizer, start, rows = Tokenizer.from_file(TOKENIZER), 0, []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        rows.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return rows


def test_shards_hold_the_tokenizer_ids_in_document_order(spark):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)][::-1], SCHEMA).repartition(3)
    with open(TOKENIZER, encoding="utf-8") as source:
        manifest = token_store.write_tokens(docs, scratch_folder(spark, "tokens"), source.read(), end_id=2)
    assert sorted(map(tuple, token_store.token_checksums(manifest).collect())) == expected(TEXTS)
    ids = {r.doc_id: r.ids for r in token_store.read_tokens(manifest).collect()}
    assert ids[1] == [2] and len(ids[9]) == 3001


def test_texts_with_added_tokens_keep_their_ids():
    """Random made-up texts, some with an added token within a word or in capitals."""
    with open(TOKENIZER, encoding="utf-8") as source:
        encoder = token_store.WordEncoder(source.read(), end_id=2)
    rng = np.random.default_rng(4)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", "oftext|>", "word", "It's", " ", "\n", "é", "12"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(500)] + ["<|endoftext|>", ""]
    ids, counts = encoder.encode(pa.array(texts))
    whole = Tokenizer.from_file(TOKENIZER)
    wanted = [whole.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == wanted


def test_prepared_order_is_kept_with_repeated_documents(spark):
    docs = spark.createDataFrame([(5, "b", 0), (3, "a", 0), (5, "b", 0)], SCHEMA).coalesce(1)
    rows = token_store.tokenize_corpus(spark, docs).collect()
    assert [(r.doc_id, r.start) for r in rows] == [(5, 0), (3, 2), (5, 4)]


def test_empty_table(spark):
    assert token_store.tokenize_corpus(spark, spark.createDataFrame([], SCHEMA)).count() == 0
