"""Text predicates and normalisations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F


def matches_any(col: Column, substrings: Iterable[str]) -> Column:
    """Case-sensitive test that ``col`` contains any of ``substrings``.

    NULL input gives false, so a NULL name matches nothing.
    """
    cond = None
    for s in substrings:
        c = col.contains(s)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def fold_spelling(col: Column) -> Column:
    """Lower-case, strip outer white space and collapse inner runs to one space."""
    return F.trim(F.regexp_replace(F.lower(col), r"\s+", " "))
