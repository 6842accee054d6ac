import random

from cartograph.llm import decontamination as D

SCHEMA = "doc_id long, text string, item_id string"
ITEM = "The quick brown fox jumps over the lazy dog while seven wizards mix a potion for the tired king of the hills."


def distance(item, text):
    """Plain dynamic programming: the item against any part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != t)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_dynamic_programming():
    rng = random.Random(3)
    for _ in range(150):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (90, 120))
        assert D.least_edits(item, text) == distance(item, text)


def test_items_are_found_up_to_their_budget():
    item, matcher, rng = D.normalized(ITEM), D.Matcher([(7, D.normalized(ITEM))]), random.Random(5)
    budget = int(len(item) * D.ERROR_RATE)
    for edits in range(budget + 4):
        letters = list(item.strip())
        for at in rng.sample(range(len(letters)), edits):
            letters[at] = rng.choice("qxz") + rng.choice(["", letters[at]])
        text = "some words before " * 30 + "".join(letters) + " and after" * 20
        least = distance(item, D.normalized(text))
        assert matcher.find(text) == ([(7, least, budget)] if least <= budget else [])


def test_documents_with_items_go_and_others_stay(spark, monkeypatch):
    monkeypatch.setattr(D, "PASS_CHARS", 50)  # one pass for each item
    docs = spark.createDataFrame([(1, "x " * 5000 + ITEM.upper().replace(" ", "\n"), "a"), (2, ITEM[:60], None), (3, None, ""), (4, "", ""), (4, "", "")], SCHEMA)
    benchmark = spark.createDataFrame([(10, ITEM), (11, None), (12, " ..."), (13, "A wholly different question about the number of moons of the planet Jupiter.")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.edits) for r in D.benchmark_matches(docs, benchmark).collect()] == [(1, 10, 0)]
    assert sorted(r.doc_id for r in D.drop_contaminated(docs, benchmark).collect()) == [2, 3, 4, 4]
    assert D.benchmark_matches(docs, benchmark.limit(0)).count() == 0
