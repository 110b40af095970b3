from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from starmart.session import build_session
from starmart.sources.extracts import Sources
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import Table
from starmart.warehouse.storage import StoredTable
from tests.awkward_sources import generate_edge_case_tables
from tests.builders import write_sources

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
        "spark.sql.warehouse.dir": f"{temp_dir}/catalog",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_folder() -> str:
    """Return the directory containing the sample data at three scale factors."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01, sf0.1."
    )


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_sources(spark: SparkSession, tmp_path) -> Callable[..., Sources]:
    """Return a factory that writes rows, keyed by table, to a new source directory. Omitted tables are empty."""
    counter = count()
    return lambda **tables: Sources(
        spark, write_sources(tmp_path / f"sources{next(counter)}", **tables)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def write_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table or scratch directory, keyed by name."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path.split("/")[-2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def stop_before_publishing() -> Callable:
    """Provide a context manager that injects and expects a failure just before the given table is published."""
    return partial(_fail_on_publish, published=False)


@pytest.fixture
def stop_after_publishing() -> Callable:
    """Provide a context manager that injects and expects a failure just after the given table is published."""
    return partial(_fail_on_publish, published=True)


@contextmanager
def _fail_on_publish(definition: Table, published: bool) -> Iterator[None]:
    original_publish = StoredTable._publish

    def publish_with_failure(table: StoredTable, *args) -> None:
        if published or table.definition is not definition:
            original_publish(table, *args)
        if table.definition is definition:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_publish", publish_with_failure)
        yield
