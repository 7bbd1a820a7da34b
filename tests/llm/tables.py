"""Small tables of invented rows for the tests."""

import os

import pytest
from pyspark.sql import DataFrame

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def documents(spark, rows) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCUMENT)


def empty(spark) -> DataFrame:
    return spark.createDataFrame([], DOCUMENT)


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}
