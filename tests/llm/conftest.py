import pytest

from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                         T.StructField("n_chars", T.LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Build a document table from (doc_id, text) pairs; all texts are made up for the tests."""
    def build(rows, **more):
        full = [(i, t, more.get("lang", "en"), "src", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENT)
    return build
