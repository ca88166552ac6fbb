"""Each job compared with its plain-SQL statement on the smallest tables."""

import pytest

from cardmart import jobs
from cardmart.plans import duckdb_sql
from compare import assert_same_rows, data_dir

STATEMENTS = sorted(n[:-4].lower() for n in dir(duckdb_sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_statement(spark, data_root, name):
    folder = data_dir("sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, folder),
                     getattr(duckdb_sql, name.upper() + "_SQL"), folder)
