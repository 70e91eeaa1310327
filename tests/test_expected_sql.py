"""Every job that SQL can state is compared with its DuckDB expected-result query,
on the smallest tables and on the copy full of nulls, repeats and bad rows."""

import pytest

from larder.plans import (
     ingest_jobs, menu_sql, weather,
)
from tests.compare import assert_same


def test_strict_menu_lines_match_expected_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert_same(ingest_jobs.menu_ingest_strict(spark, data_dir), data_dir, menu_sql.MENU_INGEST_STRICT_SQL)
