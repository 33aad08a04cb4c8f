import duckdb

from slotwise.operators import audit
from slotwise.sources.schemas import SCHEMAS
from tests.conftest import assert_same


def test_admin_activity_matches_sql(spark, sf001, duck):
    assert_same(audit.admin_activity_daily_job(spark, sf001), duck, audit.ADMIN_ACTIVITY_DAILY_SQL)


def test_table_audit_against_duckdb(spark, odd):
    got = {(r["table_name"], r["column_name"]): r for r in audit.stored_table_audit(spark, odd).collect()}
    con = duckdb.connect()
    for table, schema in SCHEMAS.items():
        path = f"{odd}/{table}.parquet"
        cols = [f.name for f in schema.fields]
        rows = con.execute(f"SELECT count(*) FROM read_parquet('{path}')").fetchone()[0]
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} "
                               f"FROM read_parquet('{path}'))").fetchone()[0]
        keys = con.execute(f"SELECT count(DISTINCT {cols[0]}) + max(CASE WHEN {cols[0]} IS NULL THEN 1 ELSE 0 END) "
                           f"FROM read_parquet('{path}')").fetchone()[0]
        for f in schema.fields:
            r = got[(table, f.name)]
            nulls = con.execute(f"SELECT count(*) FILTER (WHERE {f.name} IS NULL) "
                                f"FROM read_parquet('{path}')").fetchone()[0]
            assert (r["rows"], r["nulls"]) == (rows, nulls), (table, f.name)
            assert r["repeated_rows"] == rows - distinct
            assert r["repeated_keys"] == rows - keys
            if f.dataType.simpleString() == "string":
                empty = con.execute(f"SELECT count(*) FILTER (WHERE {f.name} = '') "
                                    f"FROM read_parquet('{path}')").fetchone()[0]
                assert r["empty"] == empty
            else:
                assert r["empty"] == 0


def test_table_audit_matches_sql(spark, sf001, duck):
    from tests.conftest import assert_same
    assert_same(audit.stored_table_audit_job(spark, sf001), duck, audit.STORED_TABLE_AUDIT_SQL)


def test_approval_lag_matches_sql(spark, sf001, duck):
    from tests.conftest import assert_same
    assert_same(audit.approval_lag_monthly_job(spark, sf001), duck, audit.APPROVAL_LAG_MONTHLY_SQL)
