"""Every query that has a SQL statement returns exactly the SQL's rows (as a multiset)."""

import importlib
import os

import pytest

from compare import diff, duck

MODULES = ("graph_queries", "funding_queries", "load_queries", "recommend_queries", "stream_queries", "table_queries")

def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"dealflow.plans.{name}")
        for attr, sql in vars(mod).items():
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, sql, id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", _pairs())
def test_query_matches_its_sql(spark, data_root, dataset, query, sql):
    data_dir = os.path.join(data_root, dataset)
    problem = diff(query(spark, data_dir), duck(data_dir), sql)
    assert problem is None, problem
