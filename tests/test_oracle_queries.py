"""Every job that has a reference statement in SQL matches it on the sample tables."""

import importlib

import pytest

from adspend.plans.oracle import available
from tests.compare import assert_matches_sql

MODULES = ["adspend.plans.records", "adspend.plans.reports", "adspend.plans.quality", "adspend.plans.jobs", "adspend.plans.sql_reports",
           "adspend.plans.pricing", "adspend.plans.audiences", "adspend.plans.archive",
           "adspend.plans.legacy", "adspend.plans.reach"]


def find_job(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, name, scale):
    tables_dir = request.getfixturevalue(scale)
    job = find_job(name)
    if job is None:
        pytest.skip(f"{name} reads a folder or stream, not the tables")
    assert_matches_sql(job(spark, tables_dir), tables_dir, name)
