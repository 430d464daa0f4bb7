"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from ridelens.runtime import new_run_dir

#: Maps A-Z to a-z and every other ASCII byte that is no letter or digit to a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

#: Stands for a missing document id where ids are compared: such rows come last.
LAST_ID = 2**63 - 1


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so later steps never recompute it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and whatever isn't ASCII, with A-Z lower-cased."""
    return text.translate(PLAIN).split()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], count: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table of one row per key, where few keys may hold most rows.

    ``count`` is the table's column with the number of rows of each key.  Keys
    that hold over a thousandth of all counted rows are fewer than a thousand,
    whatever the input's size; they are broadcast, so their rows stay where
    they are.  The other keys are shuffled.  ``how`` is ``inner`` or ``left``.
    ``rows`` is read twice and should be a stored table.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * 1000 > F.lit(total)
    hot, rest = table.filter(is_hot).drop(count), table.filter(~is_hot).drop(count)
    spread = rows.join(F.broadcast(hot), keys)
    others = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(rest, keys, how)
    return spread.unionByName(others)
