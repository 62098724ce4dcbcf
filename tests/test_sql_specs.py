"""Tests that each query with a DuckDB reference query returns the same rows as that reference."""

import pytest

from forecourt import sql_specs
from forecourt.queries import QUERIES
from tests.support import assert_same_rows, run_reference_query


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in sql_specs.names()]
)
def test_query_matches_reference_sql(spark, dataset, empty_dataset, name):
    if (name, dataset) == ("lake_to_daily_sink", empty_dataset):
        with pytest.raises(FileNotFoundError, match="run date"):
            QUERIES[name](spark, dataset)
        return
    result_df = QUERIES[name](spark, dataset)
    expected = run_reference_query(dataset, name)
    assert_same_rows(result_df, expected)
    assert not expected or result_df.columns == list(expected[0])
