from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from starmart import runtime


@pytest.fixture(autouse=True)
def few_small_tasks(configure) -> None:
    """Use few partitions for speed, and small Arrow batches so groups and lists cross batch boundaries."""
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )


@pytest.fixture
def sample_folder(data_folder: str) -> str:
    return f"{data_folder}/sf0.001"


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every intermediate DataFrame materialized during the test."""
    plans = []
    original_spool_into = runtime._spool_into

    def spool_into_spy(directory: str, df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_spool_into(directory, df)

    monkeypatch.setattr(runtime, "_spool_into", spool_into_spy)
    return plans
