import random

import numpy as np

from cartograph.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string"


def brute_force(words):
    """Every run, by trying each period from each start."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e, p) for (s, e), p in found.items())


def random_words(rng, n):
    """Made-up text of few words, with periodic stretches, some of them broken."""
    words = []
    while len(words) < n:
        root = [rng.choice("abc") for _ in range(rng.randint(1, 7))]
        words += root * rng.randint(1, 9) + root[: rng.randint(0, len(root))]
        words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 4))]
    return words[:n]


def test_runs_equal_brute_force():
    rng = random.Random(6)
    texts = [random_words(rng, rng.randint(0, 150)) for _ in range(400)] + [["a"] * 3000, ["a"] * 5, ["a"] * 6, list("abc") * 4]
    for words in texts:
        numbers = np.array([ord(w) for w in words], np.int64)
        _, numbers = np.unique(numbers, return_inverse=True)
        left = np.concatenate([[-1], numbers[:-1]])[: len(numbers)]
        assert periodic_runs.find_runs(numbers, left) == brute_force(words), " ".join(words)


def test_texts_are_cut_to_one_period(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "CHUNK_WORDS", 60)
    rng = random.Random(7)
    texts = [" \n".join(random_words(rng, rng.randint(0, 90))) for _ in range(60)] + [None, "", " \t ", "no no no no no no", "x y\x0bz", " a b c"]
    texts += texts[:3]
    rows = periodic_runs.collapse_runs(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = brute_force(words)
        assert [tuple(r) for r in row.runs] == [(s, e - s, p) for s, e, p in runs]
        dropped = {i for s, e, p in runs for i in range(s + p, e)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_text_with_one_common_phrase(spark):
    """A phrase before ever new words has very many places in one interval, and no run."""
    words = []
    for i in range(30_000):
        words += ["one", "and", "the", "same", "phrase", f"w{i}"]
    row = periodic_runs.collapse_runs(spark.createDataFrame([(None, " ".join(words), None)], SCHEMA)).first()
    assert row.runs == [] and row.text == " ".join(words)
    assert periodic_runs.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
