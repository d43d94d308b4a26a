"""Every job with reference SQL returns exactly the rows the SQL states, over the same tables."""

from __future__ import annotations

import os

import pytest

from officeflow.plans.catalog import JOBS
from officeflow.plans.compare import differences, run_reference
from officeflow.plans.sql import reference_sql

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    got = JOBS[name](spark, folder).toPandas()
    expected = run_reference(STATEMENTS[name], folder)
    assert differences(got, expected) == []


def test_every_job_is_registered():
    assert set(STATEMENTS) <= set(JOBS)
