"""Tests that jobs match their reference SQL, where available, and handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from scorewarden.jobs import JOBS
from tests.rough_data import (
    write_edge_case_tables,
    write_tables_without_fraud,
    write_tables_without_references,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    described_as,
    get_executed_plans,
    lowered_size_limits,
    collect_rows,
    run_duckdb_query,
)

MAX_CONCURRENT_JOBS = 5
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
MODEL_MODULES = (
    "drift",
    "evaluation",
    "explanations",
    "monitoring",
    "registry",
    "streams",
    "training",
    "workflows",
)


def get_reference_sql(name):
    module = f"{JOBS[name].run.__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]
MODEL_JOBS = [
    name for name, job in JOBS.items() if job.run.__module__.endswith(MODEL_MODULES)
]


def run_selected_jobs(request, spark, data_dir):
    """Run a test class's selected jobs and return futures by name. Jobs mostly idle on small tables, so they run concurrently."""

    def run_job(name):
        with described_as(spark, data_dir):
            result_df = JOBS[name].run(spark, data_dir)
            plan = result_df._jdf.queryExecution().sparkPlan().toString()
            assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]
            return collect_rows(result_df)

    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {name: pool.submit(run_job, name) for name in reversed(job_names)}
    assert not [
        plan
        for plan in get_executed_plans(spark, data_dir)
        for node in FORBIDDEN_PLAN_NODES
        if node in plan
    ]
    return futures


class TestUnmodifiedTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark):
        return run_selected_jobs(request, spark, get_data_dir("sf0.01"))

    @pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
    def test_result_matches_sql(self, results, name):
        assert_same_rows(
            results[name].result(),
            run_duckdb_query(get_reference_sql(name), get_data_dir("sf0.01")),
        )


class TestEdgeCaseTablesWithLoweredSizeLimits:
    @pytest.fixture(scope="class")
    @classmethod
    def data(cls, tmp_path_factory):
        return write_edge_case_tables(tmp_path_factory.mktemp("rough"))

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data):
        with lowered_size_limits():
            return run_selected_jobs(request, spark, data)

    @pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
    def test_result_matches_sql(self, results, data, name):
        expected = run_duckdb_query(get_reference_sql(name), data)
        assert expected
        assert_same_rows(results[name].result(), expected)


class TestTablesWithoutReferences:
    write = staticmethod(write_tables_without_references)

    @pytest.fixture(scope="class")
    @classmethod
    def data(cls, tmp_path_factory):
        return cls.write(tmp_path_factory.mktemp("lacking"))

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data):
        return run_selected_jobs(request, spark, data)

    @pytest.mark.parametrize("name", MODEL_JOBS)
    def test_result_matches_sql_when_available(self, results, data, name):
        rows = results[name].result()
        if get_reference_sql(name):
            assert_same_rows(rows, run_duckdb_query(get_reference_sql(name), data))
        elif name.startswith("train_") or name in (
            "full_model_run",
            "operating_point_intervals",
        ):
            assert rows == []


class TestTablesWithoutFraud(TestTablesWithoutReferences):
    write = staticmethod(write_tables_without_fraud)
