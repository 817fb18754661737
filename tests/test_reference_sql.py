"""Every job with a reference statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from jobs import job
from kpiloom.plans.reference import all_reference_sql

STATEMENTS = all_reference_sql()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_reference(spark, sf0001, name):
    assert_same(job(name)(spark, sf0001), duck(sf0001), STATEMENTS[name])
