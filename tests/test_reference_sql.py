"""Each library query with reference SQL gives the same rows as that SQL,
over the sf0.01 tables."""

import os

import pytest

from sqlcheck import connect, same_rows
from strata.plans import racing_runs, sales_runs

CASES = [
    *[(sales_runs, name) for name in sales_runs.REFERENCE_SQL],
    *[(racing_runs, name) for name in racing_runs.REFERENCE_SQL],
]
FUNCTIONS = {
    "stage_customers": "staged_customers",
    "stage_products": "staged_products",
    "stage_sales": "staged_sales",
    "current_customers": "transformed_customers",
    "current_products": "transformed_products",
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, folder, module, name):
    run = getattr(module, FUNCTIONS.get(name, name))
    ok, detail = same_rows(run(spark, folder), connect(folder), module.REFERENCE_SQL[name])
    assert ok, detail
