"""Every relation equals its DuckDB reference statement on the mid-size tables."""

from __future__ import annotations

import pytest

from ledgerlens.plans import from_tables, reference_sql
from tests.compare import assert_same_rows, duck

RELATIONS = sorted(reference_sql.by_relation())


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize("name", RELATIONS)
def test_relation_matches_reference(spark, mid_dir, con, name):
    df = getattr(from_tables, name)(spark, mid_dir)
    assert_same_rows(df, con, reference_sql.by_relation()[name])
