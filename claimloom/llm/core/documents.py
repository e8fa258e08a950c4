"""Build compact document join keys and join operator results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from claimloom.llm.core.sieve import BloomFilter
from claimloom.sources.scratch import materialize_with_count

# Composite join key: never null, and equal only for rows with the same id and the same text.
DOC_KEY = ["key_id", "key_hash"]


def sanitize_text(text_col: Column | str = "text") -> Column:
    """Return valid UTF-8 text, treating null as empty and replacing malformed bytes."""
    column = col(text_col) if isinstance(text_col, str) else text_col
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def text_bytes(text_col: str = "text") -> Column:
    """Return the raw UTF-8 bytes of a text column, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def select_with_key(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``DOC_KEY`` along with the given columns."""
    doc_id = col("doc_id").cast("long")
    key_id = coalesce(doc_id, lit(0))
    key_hash = xxhash64("text", doc_id.isNull(), doc_id)
    return docs_df.select(key_id.alias("key_id"), key_hash.alias("key_hash"), *columns)


def join_doc_results(
    docs_df: DataFrame, results_df: DataFrame, once: bool = False
) -> DataFrame:
    """Wrap each document in a ``doc`` struct and left join it with ``results_df``.

    ``results_df`` must have at most one row per ``DOC_KEY``. Documents that a Bloom filter rules
    out skip the shuffle. If ``once`` is set, documents with a result are deduplicated by key.
    """
    results_df, num_results = materialize_with_count(results_df, "findings")
    bloom_filter = BloomFilter(results_df, "key_hash", num_results)
    keyed_df = select_with_key(docs_df, struct("*").alias("doc"))
    candidates_df = (
        bloom_filter.passing(keyed_df).dropDuplicates(DOC_KEY)
        if once
        else bloom_filter.passing(keyed_df)
    )
    joined_df = candidates_df.join(results_df, DOC_KEY, "left")
    return joined_df.unionByName(
        bloom_filter.stopped(keyed_df), allowMissingColumns=True
    ).drop(*DOC_KEY)


def unwrap_docs(joined_df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct into its original columns, replacing or adding ``columns``."""
    doc = col("doc")
    new_cols = {name.lower(): column.alias(name) for name, column in columns.items()}
    doc_fields = joined_df.schema["doc"].dataType.names
    doc_cols = [
        new_cols.pop(name.lower(), doc[name].alias(name)) for name in doc_fields
    ]
    return joined_df.select(*doc_cols, *new_cols.values())
