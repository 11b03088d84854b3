import pytest


@pytest.fixture(autouse=True)
def small_batches(configure) -> None:
    """Give each task several Arrow batches to exercise state carried across batches."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
            "spark.sql.shuffle.partitions": 3,
        }
    )


@pytest.fixture(autouse=True)
def workers_without_the_package(spark, monkeypatch) -> None:
    """Keep the working directory off the workers' ``sys.path`` to simulate executors without this package."""
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")
