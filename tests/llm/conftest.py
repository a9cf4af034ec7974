import os
from pathlib import Path

import pytest

# Python workers import the package from the repository, as executors do from where it is installed.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids 0, 1, 2 and so on, or from (id, text, source) rows."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "s") for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, None, s, len(t or "")) for i, t, s in rows], DOCUMENTS)

    return make


# Texts made up to be awkward.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "two words", "It's DON'T we'll 're", "café été ÉTÉ", "a\x1cb c\x1d", "x<|endoftext|> <|endoftext|>. ",
    "日本語、です。🎉", "a b 　 c", "İstanbul ΣΑΣ ß ẞ ﬁ ǅ", "12,5% 3.14 !!!***", "word's, l'été.", "same text here", "same text here", "  a  b \t\n c ",
    "long " * 3000, "ab" * 9000, "\n".join(["a line of text"] * 40),
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS


@pytest.fixture(scope="session")
def stored_docs(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/documents.parquet")
