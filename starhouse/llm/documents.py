"""Column expressions for a documents table with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

# The characters that separate words.
WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty(column: str = "text") -> Column:
    """Normalize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def document_key() -> Column:
    """Build a composite key that identifies and orders documents even with duplicate or null ids (nulls last)."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def join_decisions(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents to a table with at most one row per ``document_key``, stored in its ``document`` column.

    The original document columns are nested in the ``row`` struct to avoid name collisions. ``is_repeat`` is
    true for all but one of the rows with the same id and text.
    """
    # Use an identical key type on both sides so that the window and the join share one shuffle.
    join_key = document_key().cast(decisions.schema["document"].dataType)
    keyed_documents = documents.select(
        join_key.alias("document"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return keyed_documents.withColumn("is_repeat", row_number > 1).join(
        decisions, "document", how
    )
