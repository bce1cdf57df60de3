"""Every job with a plain-SQL statement returns exactly what DuckDB computes from it."""

import pytest

from shipmart.plans import analytics, build, models, quality
from shipmart.plans.reference_sql import available, reference_sql
from tests.oracle import assert_same

JOBS = {name: getattr(mod, name) for mod in (models, analytics, quality) for name in dir(mod)
        if name in set(available())}
JOBS["build_star_schema"] = build.build_star_schema_job


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    assert_same(JOBS[name](spark, source), reference_sql(name), source, ordered=name == "dim_date")


def test_every_reference_statement_has_a_job():
    assert set(available()) == set(JOBS)
