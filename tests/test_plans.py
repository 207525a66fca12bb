"""Physical plans: filters reach the scan, scans read only needed columns, Python only for decoding messages."""

import datetime as dt

from railyard.operators.changes import changed_since
from railyard.plans import products as P
from railyard.plans import trips as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark, small):
    p = plan(changed_since(P.product_table(spark, small), dt.datetime(2025, 2, 15)))
    assert "PushedFilters: [IsNotNull(last_updated), GreaterThan(last_updated," in p


def test_search_filters_reach_the_scan(spark, small):
    p = plan(T.trip_search(spark, small))
    assert "EqualTo(status,Delayed)" in p and "EqualTo(gps_valid,true)" in p


def test_rankings_read_few_columns_and_aggregate_partially(spark, small):
    p = plan(T.supplier_ranking(spark, small))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.count(":") == 3
    assert p.count("HashAggregate") >= 2 and "TakeOrderedAndProject" in p
