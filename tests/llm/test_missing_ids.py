from collections import Counter

from cartograph.llm import quality
from cartograph.llm.decontamination import drop_contaminated
from cartograph.llm.mixing import document_sizes, mix, plan_mix
from cartograph.llm.simhash import keep_one_per_group

SCHEMA = "doc_id long, source string, text string"
WORDS = "river stone cloud paper window garden silver market winter candle bridge forest letter mirror harbour".split()


def text(n):
    """A made-up text unlike those of other numbers."""
    return " ".join(f"{w}{(n * 7919 + i * i) % 997}" for i, w in enumerate(WORDS * 3))


def test_one_document_per_group_stays(spark):
    rows = [(None, "a", text(1)), (None, "a", text(2)), (7, "a", text(3)), (7, "b", text(4)), (None, "b", text(3)), (7, "a", text(3))]
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, text(1)), (None, text(2)), (7, text(3)), (7, text(4))])


def test_each_row_is_searched_for_benchmark_items(spark):
    rows = [(None, "a", text(1)), (None, "a", text(2)), (7, "a", text(1)), (7, "b", text(3))]
    items = spark.createDataFrame([(1, text(1))], "item_id long, text string")
    kept = drop_contaminated(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, text(2)), (7, text(3))} and len(kept) == 2


def test_each_row_is_taken_as_often_as_planned(spark):
    docs = spark.createDataFrame([(i % 50 if i % 5 else None, "abc"[i % 3], text(i)) for i in range(300)], SCHEMA)
    planned = {bytes(r.key): len(r.shards) for r in plan_mix(document_sizes(docs), 64).collect()}
    taken = Counter((r.doc_id, r.source, r.text) for r in mix(docs).collect())
    assert len(planned) == 300 and sorted(taken.values()) == sorted(n for n in planned.values() if n)


def test_accepted_rows_without_an_id_stay(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels)
    accepted = quality.score_quality(docs, model).where("score >= 0.5").count()
    nameless = docs.unionByName(docs.withColumn("doc_id", docs.doc_id * None))
    assert quality.keep_good(nameless, labels).where("doc_id IS NULL").count() == accepted > 0
