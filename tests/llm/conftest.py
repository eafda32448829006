from itertools import cycle

import pytest

from tests.llm.corpora import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    sources = cycle(["web", None, "Books", "web", "é", ""])
    rows = [(*row, source) for row, source in zip(make_edge_case_rows(), sources)]
    rows += [(40, "the same row again and again", "web")] * 15
    labels = [
        (1, 0, 0),
        (None, 1, 1),
        (4, None, None),
        (7, 1, 0),
        (7, 0, 1),
        (8, 1, 7),
        (99, 1, 1),
    ]
    labels += [(20 + i, i % 2, int(i % 3 == 0)) for i in range(12)]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), rows, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Return a directory of documents and labels. ``odd_corpus`` uses large-cluster settings."""
    if request.param == "odd_corpus":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)
