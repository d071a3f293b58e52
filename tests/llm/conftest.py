import os

import pytest

from dealflow.session import ship_package


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request, data_root):
    """The small tables, and their copy with nulls and repeated rows."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="session")
def llm_spark(spark):
    ship_package(spark)
    return spark


#: Texts made up for the tests: nothing, blanks only, one word, odd white space, marks, a long and a repeated text.
ODD_TEXTS = [None, "", " \t\r\n", "word", "a\x0bb\x0cc\xa0d", "ÉA éa\nEA ea\n\n", "<|endoftext|> <| x", "12 " * 40,
             "one two three four five six seven eight nine ten " * 300, "one two three four five six seven eight nine ten " * 300]


@pytest.fixture(scope="session")
def odd_docs(llm_spark):
    rows = [(k, t, "clash", k) for k, t in enumerate(ODD_TEXTS)]
    return llm_spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, id string, batch long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
