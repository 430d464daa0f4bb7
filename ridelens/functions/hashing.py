"""Row fingerprint: MD5 of the row's record text.

The record text is ``(f1,f2,...)`` over the event columns, with
``context_device_id`` listed twice.  NULL is an empty field.  A value that is
empty or holds white space, a comma, a parenthesis, a double quote or a
backslash is double-quoted, with quotes and backslashes inside doubled.
Times print as ``YYYY-MM-DD HH:MM:SS`` plus the fraction without trailing
zeros, which is what casting a timestamp to string gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Fields of the record text, in order; the device id appears twice.
HASH_FIELDS = [
    "anonymous_id",
    "business_zoned",
    "context_app_version",
    "context_device_id",
    "context_device_id",
    "context_os_name",
    "event_name",
    "received_at",
    "created_at",
]

# Characters that force a field into double quotes: white space, comma,
# parentheses, double quote and backslash.
QUOTE_TRIGGERS = " \t\n\x0b\x0c\r,()\"\\"


def record_field(col: Column) -> Column:
    """One field of the record text; never NULL.

    Plain string functions (no regular expressions) keep this cheap: a value
    needs quotes when deleting the trigger characters shortens it.
    """
    text = col.cast("string")
    quoted = F.concat(
        F.lit('"'),
        F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('""')),
        F.lit('"'),
    )
    needs = (text == "") | (F.length(F.translate(text, QUOTE_TRIGGERS, "")) != F.length(text))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def record_text(fields: list[str] | None = None) -> Column:
    """The record text of a row over ``fields`` (default: the event hash fields)."""
    fields = fields or HASH_FIELDS
    parts = [record_field(F.col(c)) for c in fields]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def row_hash(fields: list[str] | None = None) -> Column:
    """32-digit lower-case hex MD5 of the record text."""
    return F.md5(record_text(fields))


def with_row_hash(df: DataFrame, out: str = "col_hash", fields: list[str] | None = None) -> DataFrame:
    """Add ``out``, keeping any existing non-NULL value (a backfill)."""
    h = row_hash(fields)
    if out in df.columns:
        return df.withColumn(out, F.coalesce(F.col(out), h))
    return df.withColumn(out, h)
