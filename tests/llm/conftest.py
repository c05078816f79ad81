"""Corpus fixtures for the operator tests."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_prose,
    with_conflicting_columns,
)
from tests.support import read_table


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge-case texts, prose and a very long text, with sparse, null and duplicate ids and duplicate rows."""
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, rng.randrange(400)) for _ in range(40)),
        random_prose(rng, 220_000),
    ]
    rows = [((index - 5) * 2**35, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[20],
        rows[1],
        (None, texts[21]),
        (None, "no id"),
        (rows[22][0], "another text under that id"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Return `odd_rows` as a DataFrame, with extra columns whose names collide with the operators' columns."""
    return with_conflicting_columns(make_docs_df(spark, odd_rows))


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[dict]:
    return read_table(sample_dir, "documents")
