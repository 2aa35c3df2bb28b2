import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENTS = StructType(
    [StructField("doc_id", LongType()), *(StructField(x, StringType()) for x in ("text", "lang", "source")), StructField("n_chars", LongType())]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, or from (text, lang, source) rows, numbered from 0."""

    def build(rows):
        rows = [x if isinstance(x, tuple) else (x, None, None) for x in rows]
        numbered = [(i, text, lang, source, len(text or "")) for i, (text, lang, source) in enumerate(rows)]
        return spark.createDataFrame(numbered, DOCUMENTS).repartition(3)

    return build
