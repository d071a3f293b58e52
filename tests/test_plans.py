"""Plan shape and partitioning checks: no Python outside HTML and workbook decoding, no windows over
row data, and results that do not depend on the number of shuffle partitions."""

import contextlib
import importlib
import io
import os

import pytest

PYTHON_OPERATORS = ("MapInPandas", "PythonMapInArrow", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")
PYTHON_ALLOWED = {"page_queries"}
# Queries whose plan may hold a window: over at most k rows after a top-k limit.
WINDOW_ALLOWED = {"approx_top_agencies"}
MODULES = ("graph_queries", "funding_queries", "load_queries", "recommend_queries", "page_queries")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _queries():
    out = []
    for module in MODULES:
        mod = importlib.import_module(f"dealflow.plans.{module}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and hasattr(mod, f"{name.upper()}_SQL") or name in {
                    "agency_recommendations", "rating_predictions", "event_page_items", "agency_listing_items"}:
                out.append(pytest.param(module, fn, id=name))
    return out


@pytest.mark.parametrize("module,query", _queries())
def test_plan_shape(spark, data_root, module, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    if module not in PYTHON_ALLOWED:
        assert not any(op in plan for op in PYTHON_OPERATORS), query.__name__
    if query.__name__ not in WINDOW_ALLOWED:
        assert "Window" not in plan, query.__name__


@pytest.mark.parametrize("name", ["graph_vertex_degrees", "company_dimension", "event_file_load",
                                  "agencies_ranked_by_degree", "agency_file_load"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    fn = None
    for module in MODULES:
        fn = fn or getattr(importlib.import_module(f"dealflow.plans.{module}"), name, None)
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(tuple(r) for r in fn(spark, data_dir).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
