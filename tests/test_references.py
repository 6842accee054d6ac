import datetime

from cartograph.operators.alignment import count_by_day_and_place
from cartograph.operators.references import key_references


def test_references_to_keys(spark):
    shops = spark.createDataFrame([("A", 1, "x"), ("a", 1, "X"), ("B", 2, "y"), ("C", 3, "y")], "code string, no int, row string")
    sales = spark.createDataFrame([("a", 1), ("B", 2), ("b", 9), ("zz", None), ("zz", None), ("", 3), (None, 3)], "shop string, shop_no bigint")
    empty = spark.createDataFrame([], "code string")
    found = {(r["key_column"], r["ref_column"]): r for r in key_references({"shops": shops, "sales": sales, "empty": empty}).collect()}
    # The first two shops are one row but for case, so code and no are keys; row isn't, as y has two codes.
    assert set(found) == {("code", "shop"), ("no", "shop_no")}
    text, number = found["code", "shop"], found["no", "shop_no"]
    assert (text["ref_values"], text["matched"], text["orphan_rows"]) == (3, 2, 2)
    assert (number["ref_values"], number["matched"], number["orphan_rows"]) == (4, 3, 1)


def test_rows_per_day_and_place(spark):
    a = spark.createDataFrame([("2020-03-01", "48.1, 11.5"), ("3/1/2020", "(48.1°, 11.5°)"), ("TBD", "48.1, 11.5"), ("2020-03-01", None)], "at string, site string")
    b = spark.createDataFrame([("2020/03/01 10:00:00", "48.1,11.5"), ("2020-03-02", "48.1,11.5")], "at string, site string")
    rows = count_by_day_and_place({"a": (a, "at", "site"), "b": (b, "at", "site")}).orderBy("day").collect()
    assert [(r["day"], r["a"], r["b"]) for r in rows] == [(datetime.date(2020, 3, 1), 2, 1), (datetime.date(2020, 3, 2), 0, 1)]
    assert len({r["cell"] for r in rows}) == 1
