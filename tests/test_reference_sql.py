"""Every job that has a DuckDB reference statement matches it, on real and odd tables."""

import pytest

from orderlake import entrypoints
from orderlake.plans import reference_sql
from tests.compare import assert_same, duck

NAMES = sorted(reference_sql.STATEMENTS)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(entrypoints, name)(spark, folder)
    assert_same(df, duck(folder), reference_sql.statements()[name])
