"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tripflow.plans import queries
from tripflow.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    expected = duckdb_result(data_dir, REFERENCE_SQL[name])
    got = getattr(queries, name)(spark, data_dir)
    assert_same_rows(got, expected, abs_=1e-6)
