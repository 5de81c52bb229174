"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.llm import made_up
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokenizer import BpeTokenizer
from tillhouse.sources.scratch import materialize

# Fixture names of the Spark session and data directory for each case.
CASES = {
    "sample": ("spark", "sample_dir"),
    "odd_as_if_large": ("large_spark", "odd_corpus"),
    "empty": ("spark", "empty_corpus"),
}


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(
        tmp_path_factory.mktemp("odd"),
        made_up.generate_edge_case_documents(),
        made_up.generate_edge_case_embeddings(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(tmp_path_factory.mktemp("nothing"), [], [])


@pytest.fixture(scope="session", params=CASES)
def corpus_runs(request) -> Iterator[tuple[str, dict[Callable, Future]]]:
    """Run each selected module's ``QUERY`` on one corpus concurrently, since each query uses only one core."""
    spark, data_dir = map(request.getfixturevalue, CASES[request.param])
    queries = dict.fromkeys(
        item.module.QUERY
        for item in request.session.items
        if "corpus_runs" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield data_dir, {
        query: pool.submit(lambda job: materialize(job(spark, data_dir)), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def corpus(corpus_runs) -> str:
    """Return the corpus directory."""
    return corpus_runs[0]


@pytest.fixture
def result(request, corpus_runs) -> DataFrame:
    """Return the result of the test module's ``QUERY`` on the corpus."""
    return corpus_runs[1][request.module.QUERY].result()


@pytest.fixture(scope="session")
def word_tokenizer() -> BpeTokenizer:
    return BpeTokenizer.load(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> BpeTokenizer:
    return BpeTokenizer.load(BYTE_TOKENIZER)


@pytest.fixture(scope="session", params=["word_tokenizer", "byte_tokenizer"])
def any_tokenizer(request) -> BpeTokenizer:
    return request.getfixturevalue(request.param)
