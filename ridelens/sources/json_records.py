"""Nested JSON records as flat tables.

``flatten_json`` turns nested objects into columns named by their path
(``context.os.name``) and keeps lists as values; ``explode_records`` makes one
row per element of a list inside each record, repeating chosen parent fields.
Both only generate a ``select`` / ``explode`` from the schema, so Spark runs
them column-wise inside each task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T


def _flat_columns(schema: T.StructType, base: Column | None, prefix: str, sep: str, max_level: int | None,
                  level: int = 0) -> list[Column]:
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if base is None else base.getField(f.name)
        name = f"{prefix}{sep}{f.name}" if prefix else f.name
        if isinstance(f.dataType, T.StructType) and (max_level is None or level < max_level):
            cols += _flat_columns(f.dataType, c, name, sep, max_level, level + 1)
        else:
            cols.append(c.alias(name))
    return cols


def flatten_json(df: DataFrame, sep: str = ".", max_level: int | None = None) -> DataFrame:
    """Nested struct columns become one column per leaf path; lists and maps stay as they are.

    ``max_level`` stops descending after that many levels (0 keeps top-level
    columns as they are).  Column names hold ``sep``; refer to them with backticks.
    """
    return df.select(*_flat_columns(df.schema, None, "", sep, max_level))


def _path_col(path: Sequence[str]) -> Column:
    c = F.col(f"`{path[0]}`")
    for p in path[1:]:
        c = c.getField(p)
    return c


def explode_records(df: DataFrame, record_path: Sequence[str], meta: Iterable[str | Sequence[str]] = (),
                    record_prefix: str = "", meta_prefix: str = "", sep: str = ".") -> DataFrame:
    """One row per element of the list at ``record_path``, with ``meta`` fields of the parent.

    Each step of ``record_path`` names a list field, exploded in turn (a NULL or
    empty list gives no rows).  Elements that are records are flattened, their
    columns prefixed with ``record_prefix``; meta fields are named by their path
    joined with ``sep`` and prefixed with ``meta_prefix``.  A meta name equal to
    a record column is an error.
    """
    meta_paths = [[m] if isinstance(m, str) else list(m) for m in meta]
    meta_cols = [_path_col(p).alias(meta_prefix + sep.join(p)) for p in meta_paths]
    meta_names = [meta_prefix + sep.join(p) for p in meta_paths]
    x = df.select(*meta_cols, F.explode(_path_col([record_path[0]])).alias("_rec"))
    for step in record_path[1:]:
        x = x.select(*[F.col(f"`{n}`") for n in meta_names], F.explode(F.col("_rec").getField(step)).alias("_rec"))
    rec_type = x.schema["_rec"].dataType
    if isinstance(rec_type, T.StructType):
        rec_names = [record_prefix + n for n in _leaf_names(rec_type, "", sep)]
        rec_cols = [c.alias(n) for c, n in zip(_flat_columns(rec_type, F.col("_rec"), "", sep, None), rec_names)]
    else:
        rec_names = [record_prefix + "0"]
        rec_cols = [F.col("_rec").alias(rec_names[0])]
    clash = sorted(set(meta_names) & set(rec_names))
    if clash:
        raise ValueError(f"meta fields clash with record fields: {clash}")
    return x.select(*[F.col(f"`{n}`") for n in meta_names], *rec_cols)


def _leaf_names(schema: T.StructType, prefix: str, sep: str) -> list[str]:
    names = []
    for f in schema.fields:
        name = f"{prefix}{sep}{f.name}" if prefix else f.name
        if isinstance(f.dataType, T.StructType):
            names += _leaf_names(f.dataType, name, sep)
        else:
            names.append(name)
    return names
