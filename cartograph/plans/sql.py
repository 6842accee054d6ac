"""Ad-hoc SQL over a collection: every table is registered once by name, queries stay lazy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Permits that are issued (status trimmed, any case) and cost more than 100,000, with computed columns.
PERMITS_ISSUED_ABOVE_100K = """
SELECT permit_no, district, est_cost, fee,
       fee / est_cost AS fee_share,
       CASE WHEN floor_area >= 200 THEN 'large'
            WHEN floor_area < 200 THEN 'small'
            ELSE 'unknown' END AS size_class
FROM permits
WHERE lower(trim(translate(status, chr(9) || chr(10) || chr(13), '   '))) = 'issued' AND est_cost > 100000
"""

# Session activity per device type, keeping devices used by at least two distinct users.
SESSIONS_PER_DEVICE = """
SELECT device_type,
       count(*) AS `rows`,
       count(DISTINCT user_id) AS users,
       sum(secs_elapsed) AS total_secs,
       avg(secs_elapsed) AS avg_secs
FROM web_sessions
GROUP BY device_type
HAVING count(DISTINCT user_id) >= 2
"""

# Every inspection with the permits rows whose number matches exactly (left outer join).
INSPECTIONS_WITH_PERMITS = """
SELECT i.inspection_id, i.permit_no, p.work_type, p.district, i.result
FROM inspections i
LEFT JOIN permits p ON i.permit_no = p.permit_no
"""

# The twenty most expensive distinct permits; ties on cost go to the smaller permit number.
TOP_20_PERMITS_BY_COST = """
SELECT CAST(row_number() OVER (ORDER BY est_cost DESC, permit_no ASC) AS INT) AS rank,
       permit_no, district, est_cost
FROM (
    SELECT DISTINCT permit_no, district, est_cost
    FROM permits
    WHERE est_cost IS NOT NULL
    ORDER BY est_cost DESC, permit_no ASC
    LIMIT 20
) top
"""

# Cited permit numbers found in permits (intersect) and not found (except), compared exactly.
CITED_PERMIT_NUMBERS = """
SELECT permit_no, 'both' AS side FROM (
    SELECT permit_no FROM inspections WHERE permit_no IS NOT NULL
    INTERSECT
    SELECT permit_no FROM permits
) found
UNION ALL
SELECT permit_no, 'inspections_only' AS side FROM (
    SELECT permit_no FROM inspections WHERE permit_no IS NOT NULL
    EXCEPT
    SELECT permit_no FROM permits
) missing
"""

# String, date and math functions over members.
MEMBER_SCALAR_FUNCTIONS = """
SELECT member_id,
       try_to_date(substr(CAST(timestamp_first_active AS STRING), 1, 8), 'yyyyMMdd') AS first_active_day,
       CAST(substr(CAST(timestamp_first_active AS STRING), 9, 2) AS INT) AS first_active_hour,
       upper(language) AS lang_upper,
       CASE WHEN age >= 15 AND age <= 100 THEN CAST(floor(age / 10) * 10 AS INT) END AS age_band,
       CAST(char_length(first_browser) AS INT) AS browser_len,
       date_first_booking IS NOT NULL AS booked
FROM members
"""

# Destinations with their member count and the members' mean session count.
DESTINATION_ACTIVITY = """
WITH per_user AS (
    SELECT user_id, count(*) AS actions FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT m.country_destination, d.distance_km,
       count(*) AS members,
       avg(coalesce(p.actions, 0)) AS avg_actions
FROM members m
LEFT JOIN per_user p ON p.user_id = m.member_id
LEFT JOIN destinations d ON d.country_destination = m.country_destination
GROUP BY m.country_destination, d.distance_km
"""


def register(tables: Mapping[str, DataFrame]) -> None:
    """Register every table of the collection as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], text: str, args: dict | None = None) -> DataFrame:
    """Run caller SQL against the collection; the result is a lazy DataFrame."""
    register(tables)
    return spark.sql(text, args=args) if args else spark.sql(text)


# The same queries in DuckDB's dialect, as independent references for tests.
SESSIONS_PER_DEVICE_DUCKDB = SESSIONS_PER_DEVICE.replace("`rows`", '"rows"')

MEMBER_SCALAR_FUNCTIONS_DUCKDB = """
SELECT member_id,
       CAST(try_strptime(substr(CAST(timestamp_first_active AS VARCHAR), 1, 8), '%Y%m%d') AS DATE) AS first_active_day,
       CAST(substr(CAST(timestamp_first_active AS VARCHAR), 9, 2) AS INTEGER) AS first_active_hour,
       upper(language) AS lang_upper,
       CASE WHEN age >= 15 AND age <= 100 THEN CAST(floor(age / 10) * 10 AS INTEGER) END AS age_band,
       CAST(length(first_browser) AS INTEGER) AS browser_len,
       date_first_booking IS NOT NULL AS booked
FROM members
"""

# Sessions aggregated per user, as in the feature preparation.
SESSIONS_PER_USER = """
SELECT user_id, CAST(count(*) AS BIGINT) AS rows,
       avg(secs_elapsed) AS avg_secs_elapsed, sum(secs_elapsed) AS sum_secs_elapsed,
       min(secs_elapsed) AS min_secs_elapsed, max(secs_elapsed) AS max_secs_elapsed
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

# Datasets of the latest folder listing that hold at least one data file.
LATEST_LISTING = """
SELECT dataset, CAST(count(*) AS BIGINT) AS files, CAST(sum(size) AS BIGINT) AS bytes, max(modified) AS modified
FROM (SELECT DISTINCT * FROM file_listing) f
WHERE listed_at = (SELECT max(listed_at) FROM file_listing)
  AND regexp_extract(path, '([^/]*)$', 1) <> ''
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
GROUP BY dataset
"""
