from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import takewhile

import pytest
from pyspark.sql import SparkSession

from tapewire import Warehouse, build_session
from tests import awkward
from tests.rows import write_export

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone far from UTC to catch results that depend on it."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class _Exports(dict):
    def __missing__(self, name: str):
        pytest.skip("TEST_DATA_DIR names no sample tables")


@pytest.fixture(scope="session")
def exports(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the realistic sample, edge-case and empty datasets, keyed by name."""
    export_dirs = _Exports(
        awkward=write_export(
            tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
        ),
        empty=write_export(tmp_path_factory.mktemp("empty")),
    )
    if "TEST_DATA_DIR" in os.environ:
        export_dirs["sample"] = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return export_dirs


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request: pytest.FixtureRequest, exports: dict[str, str]) -> str:
    return exports[request.param]


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session", autouse=True)
def start_early(spark, exports, tmp_path_factory) -> Iterator:
    """Yield a function that submits a test to a thread pool with its parameters and this file's fixtures."""

    def submit_test(test: pytest.Function) -> Future:
        test_args = dict(test.callspec.params) if hasattr(test, "callspec") else {}
        test_args |= {
            "spark": spark,
            "exports": exports,
            "folder": exports.get(test_args.get("folder")),
            "warehouse": Warehouse.scratch(spark),
            "tmp_path": tmp_path_factory.mktemp("early"),
        }
        return pool.submit(
            test.obj,
            *[test_args[name] for name in inspect.signature(test.obj).parameters],
        )

    pool = ThreadPoolExecutor(6)
    yield submit_test
    pool.shutdown(cancel_futures=True)


def _get_concurrency_group(test: pytest.Item) -> object | None:
    """Return the group a `concurrent` test runs with (its class, else the session), or None if unmarked."""
    return (test.cls or test.session) if test.get_closest_marker("concurrent") else None


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda test: _get_concurrency_group(test) is not test.session)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run adjacent `concurrent` tests in parallel, since small queries leave most cores idle."""
    group = _get_concurrency_group(pyfuncitem)
    if group is None:
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        tests = pyfuncitem.session.items
        for test in takewhile(
            lambda test: _get_concurrency_group(test) is group,
            tests[tests.index(pyfuncitem) :],
        ):
            test.stash[_FUTURE_KEY] = pyfuncitem.funcargs["start_early"](test)
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
