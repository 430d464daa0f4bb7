"""Checks that a row must pass to enter a table, compiled from the table's declared schema, and the typed cast.

The schema is a ``StructType``.  A row is accepted when it has as many fields as
the table has columns, every column that is not nullable is filled, every value
can be read as its column's type, and no text is longer than its column's
``VarcharType`` allows.  Times have the form ``YYYY-MM-DD HH:MM:SS[.f{1,6}]``.
Rejected rows carry the first failing check as ``reason``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ridelens.schema import EVENT_TABLE

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_TIME = "bad_time"
REASON_BAD_VALUE = "bad_value"
REASON_MISSING = "missing_value"
REASON_TOO_LONG = "too_long"

TIMES = (T.TimestampNTZType, T.TimestampType)
TEXTS = (T.StringType, T.VarcharType)


def parse_value(text: Column, kind: T.DataType) -> Column:
    """The value written in ``text``, or NULL if it can't be read as a ``kind``."""
    if isinstance(kind, TEXTS):
        return text
    if isinstance(kind, TIMES):
        return F.when(text.rlike(TIME_PATTERN), text.try_cast(kind))
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(DATE_PATTERN), text.try_cast(kind))
    return text.try_cast(kind)


def _value(df: DataFrame, field: T.StructField) -> Column:
    """The field's typed value; a column that has its type already is taken as it is."""
    given = df.schema[field.name].dataType
    return parse_value(F.col(field.name), field.dataType) if isinstance(given, TEXTS) else F.col(field.name)


def reject_reason(df: DataFrame, field_count: str | None = "field_count", schema: T.StructType = EVENT_TABLE) -> Column:
    """First failing check of a row of texts or typed values, or NULL when the row is accepted.

    A missing time counts as one that can't be read.  ``field_count`` names the
    column with the number of fields that the row had, if that is to be checked.
    """
    checks: dict[str, list[Column]] = {
        name: [] for name in (REASON_FIELD_COUNT, REASON_BAD_TIME, REASON_MISSING, REASON_BAD_VALUE, REASON_TOO_LONG)
    }
    if field_count is not None:
        checks[REASON_FIELD_COUNT].append(F.col(field_count) != len(schema))
    for field in schema:
        given, value = F.col(field.name), _value(df, field)
        unread = value.isNull() if not field.nullable else value.isNull() & given.isNotNull()
        if isinstance(field.dataType, TIMES):
            checks[REASON_BAD_TIME].append(unread)
            continue
        if not field.nullable:
            checks[REASON_MISSING].append(given.isNull())
        if not isinstance(field.dataType, TEXTS):
            checks[REASON_BAD_VALUE].append(unread)
        if isinstance(field.dataType, T.VarcharType):
            checks[REASON_TOO_LONG].append(F.coalesce(F.length(given) > field.dataType.length, F.lit(False)))
    failed = [F.when(reduce(or_, found), F.lit(name)) for name, found in checks.items() if found]
    return F.coalesce(*failed, F.lit(None).cast("string"))


def stored_schema(schema: T.StructType) -> T.StructType:
    """How a table of the declared ``schema`` is stored: its texts have no length, as the checks have seen to it."""
    return T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.VarcharType) else f.dataType, f.nullable)
            for f in schema
        ]
    )


def typed_rows(df: DataFrame, keep: tuple[str, ...] = (), schema: T.StructType = EVENT_TABLE) -> DataFrame:
    """Cast text rows to the types of ``schema`` (strings unchanged), behind the columns in ``keep``."""
    return df.select(*keep, *[_value(df, field).alias(field.name) for field in schema])


def split_valid(
    df: DataFrame, field_count: str | None = "field_count", schema: T.StructType = EVENT_TABLE
) -> tuple[DataFrame, DataFrame]:
    """(rows with ``_reason`` NULL, rows with a reason); both keep all columns plus ``_reason``."""
    x = df.withColumn("_reason", reject_reason(df, field_count, schema))
    return x.filter(F.col("_reason").isNull()), x.filter(F.col("_reason").isNotNull())
