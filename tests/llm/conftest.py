import pytest


@pytest.fixture(scope="session")
def table(spark):
    """A small table from rows and a schema; columns that operators don't know of are allowed."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
