"""Helpers for joining results back to documents with arbitrary IDs and extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct, when, xxhash64

from cardlens.llm.batches import text_or_empty


def document_key() -> Column:
    """Build a null-safe join key, aliased ``key``, from ``doc_id`` and a hash of ``text``."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def nest_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct alongside its ``key`` to avoid name collisions with helper columns."""
    return docs.select(document_key(), struct("*").alias("document"))


def unnest_with_text(nested_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``document`` struct, replacing ``text`` and updating any ``n_chars`` where the text changed."""
    schema = nested_df.schema["document"].dataType
    document = col("document").withField("text", col("new_text"))
    if "n_chars" in schema.names:
        new_length = length("new_text").cast(schema["n_chars"].dataType)
        n_chars = when(col("new_text") != col("document.text"), new_length).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return (
        nested_df.select("document", text.alias("new_text"))
        .select(document.alias("document"))
        .select("document.*")
    )
