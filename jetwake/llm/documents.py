"""Helpers for joining operator results back to the source documents, regardless of their other columns."""

from pyspark.sql import DataFrame

from jetwake.operators.lookup import Lookup

# The join key includes a text hash, so results match the correct row even when doc_id is duplicated or null.
ROW_KEY = ("row_id", "version")
KEY_COLUMNS = (
    "nvl(bigint(doc_id), 0) AS row_id",
    "xxhash64(doc_id IS NULL, text) AS version",
)


def join_on_row_key(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to results on ``ROW_KEY``, nesting document columns in a ``row`` struct to avoid collisions."""
    return Lookup(results, ROW_KEY).join(
        documents.selectExpr("struct(*) AS row", *KEY_COLUMNS), how=how
    )


def anti_join_on_row_key(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents with no matching ``ROW_KEY`` in ``results``, preserving all columns."""
    return join_on_row_key(documents, results.select(*ROW_KEY), "left_anti").select(
        "row.*"
    )
