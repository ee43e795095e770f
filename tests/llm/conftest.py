import base64

import pytest

from tallyweir.llm.plans import VOCABULARY_SETTING
from tallyweir.llm.tokenizer import Vocabulary
from tallyweir.session import settings
from tests.llm.corpus import edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd corpus"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture
def vocabulary(spark, tmp_path):
    """Yield a minimal BPE vocabulary (all bytes plus a few merges) and configure the session to use its rank file."""
    tokens = [
        *(bytes([code]) for code in range(256)),
        b"ka",
        b"lo",
        b" ka",
        b"  ",
        b"\n\n",
        b"kalo",
    ]
    path = tmp_path / "tiny.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    with settings(spark, {VOCABULARY_SETTING: str(path)}):
        yield Vocabulary.load(str(path))
