"""Physical plan shapes: top-k operators, group limits, pruned scans, no Python UDFs."""

from __future__ import annotations

import os

import pytest

from runup.plans import cleanse
from runup.sources.delimited import scan_records
from runup.sources.tables import read_lines, read_model

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark, data_root):
    return read_model(spark, os.path.join(data_root, "sf0.001"))


def test_record_split_happens_once(spark, data_root):
    lines = read_lines(spark, os.path.join(data_root, "sf0.001"))
    df = cleanse.project_event(cleanse.wide_records(scan_records(lines)))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("regexp_extract_all") == 1
