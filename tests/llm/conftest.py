import os
import tempfile

import pytest

from retailcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "corpus-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-tests-"))
    yield session


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture
def documents(spark):
    """Makes a table of documents from texts; ids count from 0 unless given."""
    def make(texts, ids=None, lang=None, source="s"):
        rows = [(i, t, lang, source) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return make
