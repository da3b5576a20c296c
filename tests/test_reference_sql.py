"""Every job that has reference SQL returns exactly what the SQL returns, on clean and odd data."""

import pytest

from wavespark.plans import modeling, publish, survey, uploads
from wavespark.plans.reference_sql import REFERENCE_SQL

from .helpers import duck, rows

JOBS = {
    name: fn
    for module in (survey, modeling, publish, uploads)
    for name, fn in vars(module).items()
    if name in REFERENCE_SQL and callable(fn) and getattr(fn, "__module__", None) == module.__name__
}


def test_every_reference_query_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    got = JOBS[name](spark, root)
    want = duck(root).sql(REFERENCE_SQL[name]).fetchall()
    assert rows(got.collect()) == rows(want)
