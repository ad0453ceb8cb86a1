"""Each job with SQL stating its result beside it matches DuckDB over the same tables.

The jobs are found by convention: a runner ``run_<name>`` and a constant
``<NAME>_SQL`` in the same module.  Rows compare as multisets; order is
tested separately.
"""

from __future__ import annotations

import importlib
import re

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connect, sf_dir

MODULES = [
    "reports", "analytics", "checks", "loads", "maintenance", "profile", "views", "streams", "travel", "upkeep", "daily",
    "history", "marketing_upkeep", "campaigns", "replay", "layout",
]


def _pairs():
    out = []
    for name in MODULES:
        module = importlib.import_module(f"paytables.plans.{name}")
        for job in re.findall(r"^def run_([a-z_]+)", open(module.__file__).read(), re.M):
            sql = getattr(module, f"{job.upper()}_SQL", None)
            if sql is not None:
                out.append(pytest.param(getattr(module, f"run_{job}"), sql, id=job))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner, sql", _pairs())
def test_job_matches_reference_sql(spark, runner, sql, sf):
    folder = sf_dir(sf)
    assert_same_rows(spark_rows(runner(spark, folder)), duck_rows(duck_connect(folder), sql))
