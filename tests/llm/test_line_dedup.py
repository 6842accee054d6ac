import itertools
import random

from cartograph.llm import line_dedup as L

SCHEMA = "doc_id long, text string, n_words string"


def words_apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def expected(docs):
    """Compare every line with every earlier one."""
    lines = [(i, n, line.split()) for i, text, _ in docs for n, line in enumerate((text or "").split("\n"))]
    lines.sort(key=lambda x: x[:2])
    dropped = {i: set() for i, _, _ in docs}
    for at, (i, n, words) in enumerate(lines):
        near = lambda other: words == other or min(len(words), len(other)) >= 5 and words_apart(words, other) <= 1
        if words and any(near(other) for _, _, other in lines[:at]):
            dropped[i].add(n)
    return {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in dropped[i]) for i, t, _ in docs}


def test_earliest_lines_stay_as_by_brute_force(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") for _ in range(n)] for n in (1, 3, 4, 5, 5, 6, 7, 9, 14)]
    docs = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randint(0, 1)] = rng.choices("abcdefgh", k=rng.randint(0, 1))
            lines.append(rng.choice([" ", "  "]).join(line))
        docs.append((i, "\n".join(lines), None))
    docs += [(100, None, "x"), (101, "", None), (102, "\n\n", None), (103, "long " * 3000, None)]
    result = L.drop_repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(3))
    assert {r.doc_id: r.text for r in result.collect()} == expected(docs)


def test_one_word_apart(spark):
    arrays = [list(x) for n in range(1, 4) for x in itertools.product("ab", repeat=n)]
    pairs = spark.createDataFrame([(a, b) for a in arrays for b in arrays], "a array<string>, b array<string>")
    for a, b, near in pairs.select("a", "b", L._one_word_apart("a", "b")).collect():
        assert near == (words_apart(a, b) <= 1), (a, b)


def test_copies_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one\ntwo", "x"), (1, "one\ntwo", "x"), (None, "two", "y")], SCHEMA)
    assert sorted(r.text for r in L.drop_repeated_lines(docs).collect()) == ["one", "one", "two"]
    assert L.drop_repeated_lines(docs.limit(0)).count() == 0
