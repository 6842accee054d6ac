from pyspark.sql import functions as F

from cartograph.functions import dates, geo


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_date_goldens(spark):
    detected = ["2014-07-01 08:56:00", "11/6/2014", "1/12/2014", "2014-01-01", "2014/01/01", "01/01/2017"]
    df = _one_column(spark, detected).select(dates.is_date_text(F.col("value")).alias("d"))
    assert all(r["d"] for r in df.collect())
    normalized = {
        "2014-07-01 08:56:00": "2014-07-01", "11/6/2014": "2014-11-06", "1/12/2014": "2014-01-12",
        "2014-01-01": "2014-01-01", "2014/01/01 12:01:01": "2014-01-01", "01/01/2017 12:01:01": "2017-01-01",
    }
    out = _one_column(spark, list(normalized)).select("value", dates.parse_day(F.col("value")).cast("string").alias("day")).collect()
    assert {r["value"]: r["day"] for r in out} == normalized


def test_date_rejects_and_fallbacks(spark):
    rejected = ["Jan 5 2014", "1/1/1", "123-45-6789", "2014-07-01 08:56:00.0", None, "2014-13-45", "2014-02-30", "12:01:01", "12345678", "1/2/14"]
    out = _one_column(spark, rejected).select("value", dates.is_date_text(F.col("value")).alias("d")).collect()
    assert not any(r["d"] for r in out)
    fallbacks = {"25/12/2014": "2014-12-25", "20140101": "2014-01-01", "2014-07-01T08:56:00": "2014-07-01", "unknown": None}
    out = _one_column(spark, list(fallbacks)).select("value", dates.parse_day(F.col("value")).cast("string").alias("day")).collect()
    assert {r["value"]: r["day"] for r in out} == fallbacks


def test_location_goldens_and_range(spark):
    found = ["23.4324, 54.2344", "-23.4324, 54.2344", "23.4324, -54.2344", "23.4324°, -54.2344°", "(47.6, 8.5)"]
    missed = ["1,234", "95.0, 10.0", "lat 1 lon 2", None]
    out = _one_column(spark, found + missed).select("value", geo.is_location_text(F.col("value")).alias("loc")).collect()
    assert {r["value"]: r["loc"] for r in out} == {**{v: True for v in found}, **{v: False for v in missed}}


def test_cell_tokens(spark):
    df = _one_column(spark, ["23.4324, 54.2344", "23.4324°, -54.2344°", "23.4324°,54.2344°", None])
    out = geo.with_location_cell(df, "value", "cell").collect()
    cells = {r["value"]: r["cell"] for r in out}
    assert cells["23.4324, 54.2344"] == "3e60d1"
    assert cells["23.4324°, -54.2344°"] == "8b7485"
    assert cells["23.4324°,54.2344°"] == "3e60d1"
    assert cells[None] is None


def test_cells_on_every_face(spark):
    # One made-up point near the centre of each cube face; each must land on its own face.
    points = [(0.0, 0.0), (0.0, 90.0), (89.0, 0.0), (0.0, 180.0), (0.0, -90.0), (-89.0, 0.0)]
    df = spark.createDataFrame(points, "lat double, lng double")
    out = geo.with_cell(df, "lat", "lng", "cell").collect()
    faces = sorted(int(r["cell"][0], 16) >> 1 for r in out)
    assert faces == [0, 1, 2, 3, 4, 5]


def test_the_quick_test_of_a_date_pattern_misses_no_date(spark):
    """Made-up spellings: what the quick test turns away could not be parsed, and it spares most failed parses."""
    parts = ["2024-1-31", "2024/01/31", "1/31/2024", "31-1-2024", "20240131", "+12024-1-1", "02024-1-1", "24-1-31", "1-1-1", "001-02-2024", "2024-1", "12345678", "123456789", "pending", "", "-", "2024-13-01"]
    texts = [p + tail for p in parts for tail in ("", " 10:00:00", "T10:00", "\n", "x", " ")]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    text, part = F.col("text"), dates.date_part(F.col("text"))
    for pattern in (*dates.DATE_PATTERNS, "yyyy-MM-dd", "d MMM yyyy"):
        found = table.select("text", dates.may_fit(text, pattern).alias("may"), F.try_to_date(part, pattern).isNotNull().alias("day")).collect()
        assert not [r.text for r in found if r.day and not r.may]
    assert table.where(dates.may_fit(text, "yyyy-M-d") & text.startswith("1/31")).count() == 0
    plain = F.coalesce(*[F.try_to_date(part, p) for p in dates.DATE_PATTERNS])
    assert table.where(~plain.eqNullSafe(dates.parse_day(text))).count() == 0


def test_cells_are_computed_in_generated_code(spark):
    """Higher-order functions are interpreted row by row. A cell of any level lies in that of the level above."""
    points = spark.createDataFrame([(47.37, 8.54), (-33.9, 151.2), (0.0, -180.0)], "lat double, lng double")
    cells = points
    for level in (9, 10):
        cells = geo.with_cell(cells, "lat", "lng", f"c{level}", level)
    assert "lambda" not in cells._jdf.queryExecution().optimizedPlan().toString()
    for r in cells.collect():
        parent = int(r["c9"].ljust(16, "0"), 16)
        child = int(r["c10"].ljust(16, "0"), 16)
        half = 1 << 2 * (30 - 9)  # the lowest set bit of a level 9 cell, half its extent
        assert parent - half < child < parent + half
