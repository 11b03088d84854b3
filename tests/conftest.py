import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import DataFrame, SparkSession

from deadhead.operators.sequences import MAX_SLICES_SETTING, MIN_SLICE_ROWS_SETTING
from deadhead.workspace import get_shared_dir
from tests.awkward import write_edge_case_tables

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all selected cases of a test marked ``together`` concurrently, since each small job leaves most cores idle.

    The cases share the first case's fixtures, except ``tmp_path``, and each reports its own outcome.
    """
    if not pyfuncitem.get_closest_marker("together"):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        test = pyfuncitem.function
        fixtures = pyfuncitem.funcargs
        # Initialize both up front because their lazy initialization is not thread-safe.
        get_shared_dir(fixtures["spark"])
        ensure_callback_server_started(fixtures["spark"].sparkContext._gateway)
        with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
            for index, case in enumerate(
                item for item in pyfuncitem.session.items if item.function is test
            ):
                arguments = {
                    name: fixtures[name] for name in inspect.signature(test).parameters
                } | case.callspec.params
                if "tmp_path" in arguments:
                    arguments["tmp_path"] /= str(index)
                    arguments["tmp_path"].mkdir()
                case.stash[_FUTURE_KEY] = pool.submit(test, **arguments)
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session whose time zone has a DST gap (02:00 to 03:00 on 2024-03-10), which must not affect results."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of small jobs, so minimize JIT compilation overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(configure) -> None:
    """Treat every sequence of more than a few rows as a hot key."""
    configure({MIN_SLICE_ROWS_SETTING: 3, MAX_SLICES_SETTING: 10_000})


@pytest.fixture
def plan_of(capsys, configure) -> Callable[..., str]:
    """Return a function that captures a DataFrame's physical plan as text."""
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain
