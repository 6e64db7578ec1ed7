import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward_corpus")
    return corpora.write(
        folder, corpora.CONFLICTING_COLUMNS, **corpora.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(
    scope="session", params=["sample_dir", "awkward_corpus", "empty_corpus"]
)
def corpus_dir(request):
    """Parametrize tests over realistic, edge-case and empty corpus tables."""
    return request.getfixturevalue(request.param)
