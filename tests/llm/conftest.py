import pytest

from triadic.llm.common import send_code

DOCUMENT = "doc_id long, text string, source string"


@pytest.fixture(scope="session")
def corpus_spark(spark):
    """The test session with the package sent to its Python workers."""
    send_code(spark)
    return spark


@pytest.fixture(scope="session")
def odd_documents(corpus_spark):
    """Made-up rows: nulls in every column, empty, repeated and long texts, tied ids, and columns named like inner ones."""
    rows = [
        (1, "One plain line of text here.\nAnother line, quite long.", "b"), (2, "", "a"), (3, None, None), (None, "No id at all here.", "a"),
        (4, "  Another line, QUITE long. \nunique words follow", "b"), (5, "One  plain\tline of text here.\nAnother line, quite long.", "c"),
        (6, "é" * 150 + " ümlaut ÄÖ", None), (6, "é" * 150 + " ümlaut ÄÖ", None), (7, "word " * 5000, "b"), (8, "\n\n \n", "a"),
        (9, "tail", "b"), (10, "tail", "z"), (None, None, None), (11, "<|endoftext|> ½ İstanbul ﬁ 2 000 it's", "a"),
    ]
    wide = [(*r, "x", "y", 1.0, 2) for r in rows]
    return corpus_spark.createDataFrame(wide, f"{DOCUMENT}, row string, doc string, rate double, `key` int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
