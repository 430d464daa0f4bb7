"""Tell which rows of a large table can match the keys of a smaller one, without shuffling the large table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: The filter has at least this many bits per key, within the limits below (as powers of two).
BITS_PER_KEY, LEAST_POWER, MOST_POWER = 8, 16, 26


def mark_matches(rows: DataFrame, wanted: DataFrame, keys: list[str], flag: str = "_may_match") -> DataFrame:
    """Add ``flag``: true for every row that agrees in ``keys`` with a row of ``wanted``, and for a few others.

    Nulls agree with each other.  Keys are told by a filter of bits, of which at
    most a million words are broadcast.  Beyond eight million keys it lets more
    and more others pass, so what is flagged is still to be joined by its keys.
    """
    power = min(MOST_POWER, max(LEAST_POWER, (BITS_PER_KEY * wanted.count()).bit_length()))
    place = F.xxhash64(*keys)
    word, bit = F.shiftrightunsigned(place, 70 - power), place.bitwiseAND(63).cast("int")
    bits = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")
    )
    found = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(bits), "_word", "left")
    hit = F.coalesce(F.expr("getbit(_bits, _bit)") == 1, F.lit(False))
    return found.select(*rows.columns, hit.alias(flag))
