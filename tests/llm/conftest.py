"""Corpus fixtures for the query tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.settings import overridden
from tests.conftest import JOIN_STRATEGIES
from tests.helpers import create_df
from tests.llm.corpora import EDGE_CASE_TABLES, TABLE_SCHEMAS


def _write_corpus(spark, folder: Path, tables: dict) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        df = create_df(spark, schema, tables.get(name, []))
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def sample_corpus(sample_archive):
    return sample_archive


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    return _write_corpus(
        spark, tmp_path_factory.mktemp("awkward_corpus"), EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture
def as_if_skewed(spark):
    """Force small inputs through the code paths for large inputs with hot keys."""
    with overridden(spark, JOIN_STRATEGIES["hot_keys"]):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_skewed")
    return request.getfixturevalue(f"{request.param}_corpus")
