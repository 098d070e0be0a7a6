"""Shapes of the physical plans that matter at scale."""

import pytest

from aerofeed.plans import index_jobs, pipeline


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def logical(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [pipeline.message_outcomes, pipeline.topic_documents, pipeline.rejected_messages])
def test_each_payload_is_parsed_once_without_python(spark, sf001, job):
    df = job(spark, sf001)
    assert logical(df).count("parseJson") == 1
    p = plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in p


def test_positional_selection_limits_before_the_shuffle(spark, sf001):
    p = plan(pipeline.rows_at(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("job", [index_jobs.top_routes, index_jobs.nearest_aircraft])
def test_top_k_is_planned_as_a_limit(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "TakeOrderedAndProject" in p or "WindowGroupLimit" in p


@pytest.mark.parametrize("job", [index_jobs.proximity_pairs, index_jobs.position_jumps, index_jobs.flight_legs,
                                 index_jobs.index_duplicates, pipeline.with_row_index])
def test_no_cross_products(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_latest_of_is_an_aggregate_not_a_window(spark, sf001):
    p = plan(index_jobs.latest_position(spark, sf001))
    assert "Window" not in p and "Aggregate" in p


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(index_jobs.bbox_search(spark, sf001))
    assert "PushedFilters" in p and "GreaterThanOrEqual(lat" in p
    assert "indexed_at" not in p.split("ReadSchema")[1].split("\n")[0]
