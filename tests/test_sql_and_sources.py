import os

import duckdb

from cartograph.plans import sql
from cartograph.sources.tables import read_tables


def _duck(sf_dir, names):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, n + '.parquet')}')")
    return con


def _norm(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def test_conformance_sql_matches_duckdb(spark, sf001):
    cases = {
        sql.PERMITS_ISSUED_ABOVE_100K: ["permits"],
        sql.INSPECTIONS_WITH_PERMITS: ["inspections", "permits"],
        sql.CITED_PERMIT_NUMBERS: ["inspections", "permits"],
        sql.SESSIONS_PER_DEVICE: ["web_sessions"],
    }
    for text, names in cases.items():
        ours = sql.run_sql(spark, read_tables(spark, sf001, names), text).collect()
        theirs = _duck(sf001, names).execute(text.replace("`rows`", '"rows"')).fetchall()
        assert _norm([tuple(r) for r in ours]) == _norm(theirs)


def test_duckdb_references(spark, sf001):
    from cartograph.operators.features import aggregate_features
    from cartograph.sources.tables import read_table

    ours = sql.run_sql(spark, read_tables(spark, sf001, ["members"]), sql.MEMBER_SCALAR_FUNCTIONS).collect()
    theirs = _duck(sf001, ["members"]).execute(sql.MEMBER_SCALAR_FUNCTIONS_DUCKDB).fetchall()
    assert _norm([tuple(r) for r in ours]) == _norm(theirs)
    ours = aggregate_features(read_table(spark, sf001, "web_sessions"), "user_id", ["secs_elapsed"]).collect()
    theirs = _duck(sf001, ["web_sessions"]).execute(sql.SESSIONS_PER_USER).fetchall()
    assert _norm([tuple(r) for r in ours]) == _norm(theirs)
    ours = sql.run_sql(spark, read_tables(spark, sf001, ["permits"]), sql.TOP_20_PERMITS_BY_COST).collect()
    theirs = _duck(sf001, ["permits"]).execute(sql.TOP_20_PERMITS_BY_COST).fetchall()
    assert [tuple(r) for r in ours] == sorted(theirs)
