"""Each query with a DuckDB statement returns the same rows as it."""

import os

import pytest

from barsmith.plans import jobs, statements
from compare import diff, duck

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SETS)
@pytest.mark.parametrize("name", statements.names())
def test_query_matches_statement(spark, data_dir, name, sf):
    folder = os.path.join(data_dir, sf)
    got = getattr(jobs, name + "_job")(spark, folder)
    want = duck(folder, statements.statement(name))
    problems = diff(got, want)
    assert not problems, "\n".join(problems)
