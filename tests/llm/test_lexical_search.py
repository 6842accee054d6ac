import math
import re

import numpy as np
import pytest

from cartograph.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, top):
    """Score every document for every item, in plain Python."""
    split = {i: TERM.findall((t or "").translate(UPPER)) for i, t in docs}
    n_docs, n_terms = sum(bool(t) for t in split.values()), sum(map(len, split.values()))
    rows = []
    for item, text in items:
        scores = []
        for i, words in split.items():
            length = 50 + 50 * len(words) * n_docs // n_terms
            score = 0
            for term in set(TERM.findall((text or "").translate(UPPER))) & set(words):
                holding, n = sum(term in w for w in map(set, split.values())), words.count(term)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                score += weight * (1_000_000_000 * n // (1000 * n + 20 * length))
            scores.append((-score, i))
        rows += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top]) if s < 0]
    return sorted(rows)


@pytest.mark.parametrize("top", [1, 7, 1000])
def test_ranking_equals_brute_force(spark, top):
    """Made-up texts: rare and common words, capitals, accents, marks within words, empty, null and repeated texts."""
    rng = np.random.default_rng(2)
    words = ["the", "The", "of", "a-b", "É", "é", "x1", "snake_case"] + [f"w{i}" for i in range(150)]
    share = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(0, 60), p=share / share.sum())) for _ in range(150)]
    docs = [(i, t) for i, t in enumerate([*texts, None, "", "!?", *texts[:20]])]
    items = [(f"q{i}", " ".join(rng.choice(words, n))) for i, n in enumerate([1, 5, 30, 90, 200])] + [("none", "unknown words"), ("null", None)]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, query_id string").repartition(3)
    queries = spark.createDataFrame(items + items[:2], "query_id string, text string")
    assert sorted(map(tuple, lexical_search.search(frame, queries, top).collect())) == brute_force(docs, items, top)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (3, "one two"), (5, "three")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "two")], "query_id long, text string")
    assert [(r.rank, r.doc_id) for r in lexical_search.search(docs, queries).collect()] == [(1, 3), (2, 4), (3, None)]
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
