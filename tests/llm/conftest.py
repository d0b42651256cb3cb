import os

import pytest


@pytest.fixture(scope="session")
def write_documents(spark, tmp_path_factory):
    """Writes texts as a documents table, with an extra column named like an operator's own."""

    def write(texts, ids=None):
        rows = [(i, t, "en", f"s{n % 3}" if n % 7 else None, 0, "x") for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
        names = "doc_id long, text string, lang string, source string, n_chars long, score string"
        folder = str(tmp_path_factory.mktemp("corpus"))
        spark.createDataFrame(rows, names).repartition(3).write.parquet(f"{folder}/documents.parquet")
        return folder

    return write


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts at the edges of what operators meet."""
    return [None, "", " \n\t ", "one", "one two three four", "é😀 ü", "a" * 30_000, "x y " * 9_000, "line\n" * 50, "same text here now ok", "same text here now ok"]


@pytest.fixture(scope="session")
def tokenizers():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
