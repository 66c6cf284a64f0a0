"""Helpers for small documents that tests make up."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    def make(texts, source="a"):
        rows = [(i, t, "en", source, None if t is None else len(t)) for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


@pytest.fixture
def write_table(workdir):
    """Write a frame as a table of a new folder and return the folder."""

    def write(**tables):
        for name, frame in tables.items():
            frame.write.parquet(f"{workdir}/{name}.parquet")
        return workdir

    return write
