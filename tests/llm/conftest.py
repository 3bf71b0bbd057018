import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, score int, shard string"


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents from (doc_id, text) rows, with further columns named like those the operators make."""
    def build(rows, source="web"):
        return spark.createDataFrame([(i, t, "en", source, None, "x", 7, None) for i, t in rows], SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def sample(spark, data_dir):
    """The documents of a small clean and a small odd table, with NULLs and repeated rows."""
    def read(name):
        return spark.read.parquet(f"{data_dir}/{name}/documents.parquet")
    return read
