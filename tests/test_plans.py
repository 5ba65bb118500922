"""Physical plans: pruned scans with pushed filters, broadcast dimensions, no Python in the hot path."""

import pytest
from gridhouse.operators import energy as energy_ops
from gridhouse.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_line(plan: str, table: str) -> str:
    return next(line for line in plan.split("\n") if "FileScan parquet" in line and f"/{table}.parquet" in line)


@pytest.fixture()
def tables(spark, sf0001):
    return {n: read_table(spark, sf0001, n) for n in ("grid_readings", "capacity_reports", "sites")}


def test_silver_energy_shuffles_twice_at_most(tables):
    plan = _plan(energy_ops.silver_energy(tables["grid_readings"], tables["sites"]))
    assert plan.count("Exchange hashpartitioning") <= 2
