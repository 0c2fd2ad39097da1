"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

from millrace.session import CHECKPOINT_DIR_KEY, build_session
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session whose time zone has different DST rules from the data's, which must not affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # On a local disk, Spark's default checkpoint file manager spawns several processes per file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    """Path to a realistic sample dataset with fifteen sites."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Path to a small synthetic dataset with many edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", autouse=True)
def concurrent_tests(request, tmp_path_factory):
    """Run a module's tests marked ``concurrent`` in a thread pool, since a single test leaves most cores idle."""

    def resolve_argument(item, name):
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name in parameters and name != "folder":
            return parameters[name]
        return request.getfixturevalue(parameters.get(name, name))

    with ThreadPoolExecutor(5) as pool:
        for item in request.session.items:
            if item.module is request.module and item.get_closest_marker("concurrent"):
                with suppress(pytest.skip.Exception):
                    arguments = {
                        name: resolve_argument(item, name)
                        for name in inspect.signature(item.obj).parameters
                    }
                    item.stash[_FUTURE_KEY] = pool.submit(item.obj, **arguments)
        yield
        pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of a test already submitted to the thread pool instead of running it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
