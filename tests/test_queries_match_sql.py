"""Every job that has an independent SQL statement returns the same rows as DuckDB."""

import pytest

from ledgerline import jobs
from ledgerline.plans import expected_sql

from compare import assert_matches_sql

CASES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(expected_sql)
    if name.endswith("_SQL") and not name.startswith("_")
)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", CASES)
def test_query_matches_sql(spark, scale, query):
    from conftest import data_dir

    folder = data_dir(scale)
    df = getattr(jobs, query)(spark, folder)
    assert_matches_sql(df, getattr(expected_sql, f"{query.upper()}_SQL"), folder)
