import os
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from speakerlake.plans.models import load_stored_scorer
from speakerlake.session import build_session
from speakerlake.sources.archive import TABLE_SCHEMAS, Archive
from tests import by_hand
from tests.odd_archive import write_edge_case_archive


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        action="append",
        help="archive to check the queries on: a folder, a name in TEST_DATA_DIR, or 'made-up'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        archive_names = metafunc.config.getoption("--archive") or ["made-up", "sf0.01"]
        metafunc.parametrize("data_dir", archive_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow two attempts per task, so that failed tasks are retried as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("archive")
    write_edge_case_archive(folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Archive:
    return Archive(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_by_hand(odd_dir) -> by_hand.Archive:
    return by_hand.Archive(odd_dir)


@pytest.fixture(scope="session")
def scorer(odd):
    return load_stored_scorer(odd)


@pytest.fixture(scope="session")
def data_dir(request, odd_dir) -> str:
    """Return the directory of each archive that the query tests run against."""
    if request.param == "made-up":
        return odd_dir
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(scope="session")
def expected(data_dir) -> by_hand.Archive:
    return by_hand.Archive(data_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def executed(spark):
    """Provide a function that runs a job and returns the physical plans of its queries.

    It fails if a plan contains a nested loop join, Cartesian product or row-at-a-time Python UDF.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        executions = map(recent.apply, range(recent.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    def capture_plans(job) -> str:
        previous_plans = get_recent_plans()
        job()
        new_plans = [
            plan
            for execution_id, plan in get_recent_plans().items()
            if execution_id not in previous_plans
        ]
        plan_text = "".join(
            plan.partition("== Initial Plan ==")[0] + _extract_plan_details(plan)
            for plan in new_plans
        )
        assert new_plans and not re.search(
            "NestedLoop|Cartesian|BatchEvalPython", plan_text
        )
        return plan_text

    return capture_plans


def _extract_plan_details(plan: str) -> str:
    """Return the operator details that follow the final and initial trees of a formatted AQE plan."""
    return plan.partition("== Initial Plan ==")[2].partition("\n(1) ")[2]
