"""Find short license notices in texts, allowing for a few typing or scanning errors.

A notice with ``k`` errors, cut into ``k + 1`` pieces, holds one piece unchanged.
So all pieces of all notices are searched at once as exact strings, and only
around those found does a bounded-error pattern look for the whole notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelens.llm.common import plain_words
from ridelens.sources.parquet import read_table

#: Label and wording of each notice, as lower-case words without punctuation.
NOTICES = (
    ("mit", "mit license"),
    ("mit", "mit licence"),
    ("mit", "under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache", "apache license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "general public license"),
    ("gpl", "gnu general public license"),
    ("gpl", "gnu gpl"),
    ("bsd", "bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("mpl", "mozilla public license"),
    ("isc", "isc license"),
    ("cc", "licensed under cc by"),
    ("cc", "creative commons attribution"),
    ("cc0", "creative commons zero"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("reserved", "all rights reserved"),
)

#: A notice may hold one error (a character added, lost or replaced) for every so many characters.
CHARS_PER_ERROR = 12

#: What `find_notices` returns for each place where a notice stands.
PLACE = "struct<label string, notice string, first_word int, end_word int, errors int>"


class NoticeSearch:
    """Searches texts of plain words, joined by one space, for ``notices``."""

    def __init__(self, notices: tuple[tuple[str, str], ...], chars_per_error: int):
        pieces: dict[str, list[tuple[int, int]]] = {}
        self.notices = []
        for number, (label, wording) in enumerate(notices):
            errors = len(wording) // chars_per_error
            # Notices start and end where words do.
            pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(wording, literal_spaces=True)}){{e<={errors}}}(?= )")
            self.notices.append((label, wording, errors, pattern))
            cuts = [len(wording) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in pairwise(cuts):
                pieces.setdefault(wording[start:end], []).append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def places(self, words: list[bytes]) -> list[tuple[str, str, int, int, int]]:
        """Label, wording, first word, word behind the last one and errors of each place, in that order of notices."""
        text = f" {b' '.join(words).decode()} "
        candidates = {
            (number, last + 1 - length - offset)
            for last, (length, places) in self.pieces.iter(text)
            for number, offset in places
        }
        found = {}
        for number, start in candidates:
            _, wording, errors, pattern = self.notices[number]
            # One character more on either side shows where words start and end.
            left = max(start - errors - 1, 0)
            match = pattern.search(text[left : start + len(wording) + errors + 1])
            if match:
                found[number, left + match.start(), left + match.end()] = sum(match.fuzzy_counts)
        if not found:
            return []
        starts = np.cumsum([1, *(len(word.decode()) + 1 for word in words)])
        return [
            (*self.notices[n][:2], int(np.searchsorted(starts, a)), int(np.searchsorted(starts, b)), errors)
            for (n, a, b), errors in sorted(found.items())
        ]


@cache
def notice_search(notices: tuple[tuple[str, str], ...], chars_per_error: int) -> NoticeSearch:
    """One search per Python worker."""
    return NoticeSearch(notices, chars_per_error)


def find_notices(
    documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, chars_per_error: int = CHARS_PER_ERROR
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``places`` (a list of `PLACE`) for every row of ``documents``.

    Words are runs of letters, digits and characters beyond ASCII, counted from
    0; punctuation, white space and the case of A-Z don't matter.  Every place
    that holds a notice's exact wording is returned with 0 errors.  Near others
    there may be several places with errors that overlap.  A null or empty text
    has no words and no places.  Rows without an id and repeated rows are
    searched like any other; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = notice_search(notices, chars_per_error)
        names = ["label", "notice", "first_word", "end_word", "errors"]
        kind = pa.list_(pa.struct([(n, pa.string() if n in names[:2] else pa.int32()) for n in names]))
        for batch in batches:
            n_words, places = [], []
            for text in batch.column(1):
                words = plain_words(text.as_py() or b"")
                n_words.append(len(words))
                places.append([dict(zip(names, place, strict=True)) for place in search.places(words)])
            columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(places, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "places"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, places array<{PLACE}>")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names: where one of three names stands exactly, and what all notices add.

    ``score`` is 1 for an exact notice, less for one with errors, and 0 without any.
    """
    found = find_notices(read_table(spark, folder, "documents"))
    names = ["mit license", "apache license", "general public license"]
    exact = F.filter("places", lambda p: (p["errors"] == 0) & p["notice"].isin(names))
    starts = F.transform("exact", lambda p: p["first_word"].cast("long"))
    likeness = F.transform("places", lambda p: 1 - p["errors"] / F.char_length(p["notice"]))

    def labels(places: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )
