import pytest


@pytest.fixture
def table(spark):
    """Small tables from rows; the schema is a DDL string."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
