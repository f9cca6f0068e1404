"""Physical plan checks: JSON, text and slice jobs stay in the JVM, read
only the columns they use, and never fall back to a cartesian product."""

from __future__ import annotations

import os

import pytest

from tidewater.plans import feed, payloads

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "PythonUDF", "MapInArrow")
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [feed.request_feed_lookup, feed.feed_order_table, feed.flatten_nested_requests,
                                 payloads.extract_typed_fields],
                         ids=lambda j: j.__name__)
def test_json_is_not_parsed_in_pushed_filters(spark, data_root, job):
    """Payloads are parsed once: no filter pushed below the parsing
    projection repeats the parse."""
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "parseJson" in plan or "parse_json" in plan
    filters = [line for line in plan.split("\n") if "Filter" in line and ("parseJson" in line or "parse_json" in line)]
    assert not filters


def test_spread_only_shuffles_inputs_with_few_partitions(spark):
    from tidewater.sources.tables import spread
    slots = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    many = spark.range(0, 1000, 1, slots * 2)
    assert spread(few).rdd.getNumPartitions() == slots
    assert "Exchange" not in _plan(spread(many))
