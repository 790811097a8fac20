import os
from pathlib import Path

import pytest

#: Columns of the documents table, with an extra one whose name an operator might use itself.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, statistics string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, or from (doc_id, text) pairs."""
    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "own") for i, t in rows], COLUMNS)

    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
