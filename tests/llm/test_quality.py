import numpy as np
import pytest
from pyspark.sql import functions as F

from cartograph.llm import quality

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int"


def made_up_texts(n, share, seed):
    """Plain sentences, and junk of repeated words and signs."""
    rng = np.random.default_rng(seed)
    words = [f"{a}{b}" for a in ("ta", "ri", "mon", "sel", "ver") for b in ("len", "do", "kas", "mi", "th", "rope")]
    out = []
    for i in range(n):
        good = rng.random() < share
        chosen = rng.choice(words, rng.integers(20, 60))
        text = " ".join(chosen).capitalize() + "." if good else " ".join(np.repeat(chosen[:9], 4)).upper() + " $$$ !!!"
        out.append((i, text, int(good)))
    return out


def test_gradient_is_that_of_the_non_negative_risk():
    rng = np.random.default_rng(1)
    good, unlabelled = rng.normal(0.4, 1, (60, quality.N_FEATURES)), rng.normal(-0.4, 1, (80, quality.N_FEATURES))
    model = quality.Model(good, unlabelled, 0.4)

    def risk():
        out_p, out_u = (model._forward(x)[1] for x in (good, unlabelled))
        bad = np.logaddexp(0, out_u).mean() - 0.4 * np.logaddexp(0, out_p).mean()
        return 0.4 * np.logaddexp(0, -out_p).mean() + bad if bad >= 0 else -bad

    for scale in (0.1, 1.0):  # the second pushes the risk of bad texts below zero or keeps it above
        model.weights = [rng.normal(0, 0.1, w.shape) * scale for w in model.weights]
        gradient = model._gradient(good, unlabelled, 0.4)
        for part, at in ((0, (3, 2)), (1, (5,)), (2, (7,)), (3, ())):
            weight, step = model.weights[part], np.zeros_like(model.weights[part])
            step[at] = 1e-5
            model.weights[part] = weight + step
            above = risk()
            model.weights[part] = weight - step
            assert gradient[part][at] == pytest.approx((above - risk()) / 2e-5, abs=1e-6)
            model.weights[part] = weight


@pytest.mark.parametrize("positives_only", [True, False])
def test_held_out_texts_are_told_apart(spark, positives_only):
    texts = made_up_texts(3000, 0.6, seed=2)
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in texts], DOCS)
    labels = spark.createDataFrame([(i, good) for i, _, good in texts if i % 2 and (good or not positives_only)], LABELS)
    scores = quality.score_quality(docs, quality.train(docs, labels)).join(docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out")), "doc_id")
    truth = {i: good for i, _, good in texts}
    right = [(r.score >= 0.5) == truth[r.doc_id] for r in scores.where("held_out").collect()]
    assert len(right) > 900 and np.mean(right) > 0.97


@pytest.mark.parametrize("share", [0.3, 0.7])
def test_prior_is_estimated_without_bad_labels(share):
    features = {good: np.array([quality.text_features(t) for _, t, g in made_up_texts(4000, share, seed=3) if good is None or g == good]) for good in (1, None)}
    assert quality.estimate_prior(features[1], features[None]) == pytest.approx(share, abs=0.08)


def test_empty_tables_and_missing_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (2, "word " * 100_000, "z")], DOCS)
    none = spark.createDataFrame([], LABELS)
    assert quality.keep_good(docs, none).count() == 3 and quality.keep_good(docs.limit(0), none).count() == 0
    labels = spark.createDataFrame([(1, 1), (2, 0), (5, None)], LABELS)
    assert quality.keep_good(docs.limit(0), labels).columns == docs.columns
    assert {r.score for r in quality.score_quality(docs, quality.train(docs, none)).collect()} == {0.5}
