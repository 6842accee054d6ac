import math
from collections import Counter

import numpy as np
import pytest

from cartograph.llm import pitman_yor

SCHEMA = "doc_id long, text string, learn boolean, score string"


def mean_tables(customers, opening, discount):
    """The exact mean number of tables, from the weight of all seatings with as many tables."""
    weights = {1: 1.0}
    for seated in range(1, customers):
        grown = Counter()
        for tables, weight in weights.items():
            grown[tables + 1] += weight * opening
            grown[tables] += weight * (seated - discount * tables)
        weights = grown
    return sum(t * w for t, w in weights.items()) / sum(weights.values())


@pytest.mark.parametrize(("customers", "opening"), [(1, 0.5), (2, 0.1), (5, 0.7), (9, 4.0)])
def test_sampled_tables_have_the_true_distribution(customers, opening):
    n = 20_000
    tables = pitman_yor.sample_tables(np.full(n, float(customers)), np.full(n, opening), 0.6, np.random.default_rng(1))
    assert tables.min() >= 1 and tables.max() <= customers
    assert tables.mean() == pytest.approx(mean_tables(customers, opening, 0.6), rel=0.02)


def test_scores_of_single_words_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "CHUNK_TOKENS", 40)
    monkeypatch.setattr(pitman_yor, "RANGE_TOKENS", 50)
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["The", "the", "cat", "É", "é", "x\x1fy", *"abcdefgh"], rng.integers(0, 30))) for _ in range(40)]
    texts += [None, "", " \n ", "unknown words", texts[0], texts[0]]
    docs = spark.createDataFrame([(i if i % 9 else None, t, i % 3 > 0, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    tokens = [[w.lower() for w in (t or "").encode().split()] + ["end"] for t in texts]
    count = Counter(t for i, ts in enumerate(tokens) if i % 3 for t in ts)
    total = sum(count.values())
    expected = sorted((len(ts), sum(count[t] > 0 for t in ts), total, round(sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in ts), 6)) for ts in tokens)
    rows = pitman_yor.score_texts(docs).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    again = pitman_yor.score_texts(docs).collect()
    assert sorted(r.score for r in rows) == pytest.approx(sorted(r.score for r in again)) and max(r.score for r in rows) < 0


def test_order_of_words_counts_on_held_out_texts(spark):
    """Made-up language in which each word is followed by one of three."""
    rng = np.random.default_rng(8)

    def text():
        word, words = 0, []
        for _ in range(80):
            word = (3 * word + int(rng.integers(1, 4))) % 50
            words.append(f"w{word}")
        return words

    rows = [(i, " ".join(text()), True, None) for i in range(300)]
    held_out = [text() for _ in range(40)]
    rows += [(1000 + i, " ".join(t), False, None) for i, t in enumerate(held_out)]
    rows += [(2000 + i, " ".join(rng.permutation(t)), False, None) for i, t in enumerate(held_out)]
    scores = {r.doc_id: r for r in pitman_yor.score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i in range(40):
        assert scores[1000 + i].score > 0.5 * scores[1000 + i].base_score and scores[1000 + i].score > scores[2000 + i].score
    # 80 words from three choices each are the least uncertain that a model can be.
    mean = np.mean([scores[1000 + i].score for i in range(40)])
    assert -80 * math.log10(3) * 1.15 < mean < -80 * math.log10(3) * 0.98


def test_empty_table(spark):
    assert pitman_yor.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
