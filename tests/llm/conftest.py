from datetime import date

import pytest


@pytest.fixture(scope="session")
def write_documents(spark, tmp_path_factory):
    """Stores rows of (doc_id, text, lang, source) as a table of documents, with columns that queries must ignore."""

    def write(rows: list[tuple], labels: list[tuple] = ()) -> str:
        folder = tmp_path_factory.mktemp("tables")
        docs = [(*row, -1, "clash", date(2020, 1, 1)) for row in rows]
        shape = "doc_id long, text string, lang string, source string, n_chars long, score string, row date"
        spark.createDataFrame(docs, shape).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return str(folder)

    return write


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up documents: nulls, empty and very long texts, repeated rows and ids, unusual characters."""
    long = " ".join(f"word{number % 977}" for number in range(30_000))
    return [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", None), (4, "one", None, "a"), (4, "one", None, "a"),
        (4, "another text with the same id", "en", "b"), (5, "a\x00b ퟿ \U0001f600 é x", "fr", "b"), (6, long, "en", "a"),
        (7, long + " end", "en", "a"), (None, "no id", "en", "a"), (8, "x" * 5000, "en", "c"), (9, "1 2 3 ...", "en", "c"),
    ]
