"""Check that each job with a companion `.sql` file returns the same rows as that SQL in DuckDB."""

import pytest

from balancete.catalog import jobs
from balancete.statements import load_statement, find_statement_files
from tests.support.compare import assert_matches_sql
from tests.support.models import MODEL_STUBS
from tests.support.tables import connect_duckdb

JOBS = jobs()
STATEMENTS = {name: name for name in JOBS if name in find_statement_files()}
STATEMENTS["run_user_sql"] = "table_overview"


def assert_job_matches_sql(spark, job_name, data_dir):
    result_df = JOBS[job_name](spark, data_dir, **MODEL_STUBS.get(job_name, {}))
    assert_matches_sql(
        result_df, connect_duckdb(data_dir), load_statement(STATEMENTS[job_name])
    )


@pytest.mark.parametrize("tables", ["sample_dir", "rough_dir"])
def test_hand_keyed_audit_matches_access_key_audit_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    connection = connect_duckdb(data_dir)
    connection.execute("CREATE OR REPLACE VIEW nf_cabecalho AS FROM nf_digitadas")
    findings_df = JOBS["hand_keyed_audit"](spark, data_dir)
    assert_matches_sql(findings_df, connection, load_statement("access_key_audit"))
    assert findings_df.select("finding").distinct().count() == 6
