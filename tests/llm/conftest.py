import os
from pathlib import Path

import pytest

from tests.llm import by_hand
from tests.llm.made_up import write_corpus


@pytest.fixture(scope="session")
def made_up_corpus(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    write_corpus(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["made-up", "sf0.01"])
def corpus(request, made_up_corpus) -> str:
    """Return the directory of each corpus that the query tests run against."""
    if request.param == "made-up":
        return made_up_corpus
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str | None]:
    """Return the corpus texts keyed by `doc_id`, in ascending order."""
    return dict(
        sorted((d["doc_id"], d["text"]) for d in by_hand.read_rows(corpus, "documents"))
    )


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for `(doc_id, text)` DataFrames, with extra columns to test name collisions."""

    def make_documents(rows, *extra_columns: str):
        docs = spark.createDataFrame(list(rows), "doc_id bigint, text string")
        return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))

    return make_documents
