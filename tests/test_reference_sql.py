"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from transect import jobs
from transect.reference_sql import reference_sql

QUERIES = sorted(reference_sql())


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder), duck(folder), reference_sql()[name])
