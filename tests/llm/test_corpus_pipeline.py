import random

import corpus_pipeline
from cartograph.session import scratch_folder

WORDS = [f"{a}{b}{c}" for a in ("ta", "ri", "mon", "sel", "ver") for b in ("len", "do", "kas", "mi") for c in ("", "th", "rope", "na")]


def write(spark, root, documents, benchmark, labels):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")


def test_planted_documents_go_and_clean_ones_stay(spark):
    """Made-up documents: plain ones, copies, one with a benchmark item, a tiny source at its cap, null and repeated ids."""
    rng = random.Random(1)

    def text(n=120):
        return " ".join(rng.choice(WORDS) for _ in range(n)) + "."

    item = text(40)
    clean = [(i, text(), "en", f"s{i % 3}", 0) for i in range(60)]
    copies = [(100 + i, clean[i][1], "en", "s0", 0) for i in range(10)]
    leaked = [(200, f"{text()} {item} {text()}", "en", "s1", 0)]
    odd = [(300, text(10), "en", "tiny", 0), (None, text(), "en", None, 0), (5, text(), "en", "s2", 0), (301, None, None, "s1", None), (302, "", "en", "s1", 0)]
    root = scratch_folder(spark, "corpus")
    write(spark, root, clean + copies + leaked + odd, [(1, item)], [(i, 1, 0) for i in range(40)])
    stages = {}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stages[name] = docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    after = [{r.doc_id for r in stages[name].collect()} for name in ("near-duplicates", "benchmark decontamination")]
    assert after[0] >= {*range(60), 200, 300, None} and not after[0] & set(range(100, 110))
    assert after[0] - after[1] == {200}
    assert stages["source mixing"].where("doc_id = 300").count() == 3

    stored = corpus_pipeline.run(spark, root).collect()
    ids = {r.doc_id for r in stored}
    assert ids <= after[1] and len(ids) > 40 and all(r.n_tokens > 0 for r in stored)


def test_empty_tables(spark):
    root = scratch_folder(spark, "corpus")
    write(spark, root, [], [], [])
    assert corpus_pipeline.run(spark, root).count() == 0
