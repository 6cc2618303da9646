"""Test every query against its SQL definition or brute-force check on three datasets."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.catalog import get_all_queries
from orderloom.definitions import definitions
from tests.builders import write_extracts
from tests.expectations import CHECKS
from tests.support import assert_matches_definition, event_log, events

QUERIES = get_all_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)
NON_PLAN_EVENTS = [
    *(f"SparkListener{kind}" for kind in ("TaskStart", "TaskEnd", "JobStart")),
    *(f"SparkListenerStage{kind}" for kind in ("Submitted", "Completed")),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_extracts(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def plan_log(tmp_path_factory):
    return tmp_path_factory.mktemp("plans") / "log"


@pytest.fixture(scope="module")
def results(request, spark, folders, plan_log):
    """Run the selected cases concurrently, since planning dominates small queries' runtime."""

    def run_query(dataset: str, name: str):
        spark.sparkContext.setJobDescription(name)
        df = QUERIES[name](spark, folders[dataset])
        return df, df.collect()

    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    with event_log(spark, plan_log, *NON_PLAN_EVENTS), ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query(results, folders, data, name):
    df, rows = results.pop((data, name)).result()
    if name in CHECKS:
        CHECKS[name](rows, folders[data])
    else:
        assert_matches_definition(df, folders[data], name, rows)


def test_executed_plans_have_no_unscalable_operators(results, plan_log):
    """Check every executed plan, including intermediate writes and micro-batches."""

    def collect_operators(node: dict) -> set[str]:
        return {node["nodeName"]}.union(*map(collect_operators, node["children"]))

    queries_by_op = defaultdict(set)
    for event in events(plan_log, "SQLExecutionStart"):
        for operator in collect_operators(event["sparkPlanInfo"]):
            queries_by_op[operator].add(event["description"])
    assert not {
        op: queries_by_op[op]
        for op in queries_by_op
        if any(banned in op for banned in UNSCALABLE_OPERATORS)
    }


def test_every_query_has_docstring_and_exactly_one_reference_check():
    for name, query in QUERIES.items():
        assert query.__doc__
        assert (name in definitions()) != (name in CHECKS), name
