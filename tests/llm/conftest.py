import pytest


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to three rows so that groups span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
