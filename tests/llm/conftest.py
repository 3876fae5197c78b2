import pytest

from footfall.plans.settings import session_settings
from tests.llm.corpus import make_edge_case_rows, make_documents_df


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as they would at scale."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    make_documents_df(spark, rows).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    make_documents_df(spark, []).write.parquet(path)
    return spark.read.parquet(path)
