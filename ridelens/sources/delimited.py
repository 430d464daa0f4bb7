"""Delimited export files given as a table of lines (one row per line).

Each file is one ``file_name``; its first line (by ``line_no``) is the header
naming the event columns.  A data line splits at the separator outside double
quotes; a quoted field loses its quotes and a doubled quote inside it becomes
one.  Everything else is kept as written; NULL markers are turned into NULLs
by :func:`normalize_nulls` as a separate step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from ridelens.schema import NULL_TOKENS, STRING_COLUMNS, TIME_COLUMNS

FIELD_NAMES = STRING_COLUMNS + TIME_COLUMNS


def strip_one_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column, sep: str = ";") -> Column:
    """Split a line at ``sep`` outside double quotes and unquote each field.

    The line is prefixed with the separator and scanned once for fields made of
    unquoted runs and quoted parts; the possessive quantifiers keep the scan
    linear and its stack flat, however long a field is.  An open quote reaches
    to the end of the line.  A field that is quoted as a whole loses its quotes
    and each doubled quote inside becomes one; any other is kept as written.
    """
    if len(sep) != 1 or sep in '"\n':
        raise ValueError(f"a separator is one character other than a double quote or line feed, not {sep!r}")
    literal = sep if sep.isalnum() else f"\\{sep}"
    token = rf'{literal}((?:[^{literal}"]++|"[^"]*+(?:"|\z))*+)'
    parts = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(token), 1)
    return F.transform(
        parts,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def fields_to_columns(fields: Column, names: list[str] = FIELD_NAMES) -> list[Column]:
    """The first ``len(names)`` fields as named columns; missing ones are NULL."""
    return [F.try_element_at(fields, F.lit(i + 1)).alias(n) for i, n in enumerate(names)]


def unpack_fields(fields: Column, names: list[str] = FIELD_NAMES) -> Column:
    """A generator producing the named fields and ``field_count`` from an array of fields.

    Going through a generator keeps the optimizer from copying the split
    expression into every later filter, so each line is split exactly once.
    """
    return F.inline(F.array(F.struct(*fields_to_columns(fields, names), F.size(fields).cast("int").alias("field_count"))))


def split_lines(
    lines: DataFrame, sep: str = ";", keep: tuple[str, ...] = (), names: list[str] = FIELD_NAMES
) -> DataFrame:
    """Data lines split into the fields ``names`` and ``field_count``, behind the columns in ``keep``.

    Lines that are empty after dropping one trailing carriage return are skipped.
    """
    x = lines.withColumn("_text", strip_one_cr(F.col("line"))).filter(F.col("_text") != "")
    return x.withColumn("_f", split_fields(F.col("_text"), sep)).select(*keep, unpack_fields(F.col("_f"), names))


def read_delimited_lines(lines: DataFrame, sep: str = ";", keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """Parse export lines into text fields, one row per data line.

    The header of each file is its smallest ``line_no``.  Headers are looked up
    by file and line, so that the lines of one large file needn't meet in one task.
    """
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return split_lines(lines.join(headers, ["file_name", "line_no"], "left_anti"), sep, keep)


def normalize_nulls(df: DataFrame, columns: Iterable[str] = FIELD_NAMES, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn exact, case-sensitive missing-value markers into NULL."""
    tokens = list(tokens)
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in columns})
