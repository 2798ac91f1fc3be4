import pytest

from tests.llm.corpus import (
    generate_edge_case_documents,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_documents()


@pytest.fixture(scope="session")
def odd(spark, odd_rows, tmp_path_factory):
    """Return the edge-case documents, read from several Parquet files, with extra columns to test name collisions."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    table(spark, odd_rows).repartition(3).write.parquet(path)
    return with_conflicting_columns(spark.read.parquet(path))


@pytest.fixture(scope="session")
def no_documents(spark):
    return table(spark, [])
