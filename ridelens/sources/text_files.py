"""Text files under a folder or any URI, one row per line or per record."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ridelens.runtime import new_run_dir
from ridelens.sinks.tables import write_version

#: One record or a part of one.  ``opens`` is null for whole records; a part either opens a record or goes on with one.
RECORD = "file string, start long, first boolean, opens boolean, line string"


def _lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """``line``, ``file`` and ``start`` of the piece that holds it; large files are read in pieces.

    With ``files_per_batch``, files are read as a stream as they arrive.
    """
    reader = spark.read if files_per_batch is None else spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
        )
    )


def _relative_name(spark: SparkSession, path: str) -> Column:
    """Name of the file in the column ``file``, relative to the folder ``path``; a single file has its own name."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath().rstrip("/")
    # File paths come percent-encoded; a plus sign in them stands for itself.
    full = F.regexp_replace(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    own = F.lit(base.rsplit("/", 1)[-1])
    return F.when(full == base, own).otherwise(F.substring(full, F.lit(len(base) + 2), F.length(full))).alias("file_name")


def without_headers(lines: DataFrame) -> DataFrame:
    """Leave out each file's first line: the first row of the piece that starts the file."""
    found = lines.withColumn("row", F.monotonically_increasing_id())
    headers = found.groupBy("file").agg(F.min(F.when(F.col("start") == 0, F.col("row"))).alias("row"))
    return found.join(headers.select("row"), "row", "left_anti").drop("row")


def read_text_lines(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """``file_name`` (relative to the folder ``path``) and ``line`` of the file ``path``, or of all files below it.

    Only line feeds end a line.  With ``header``, the first line of each file is
    left out.
    """
    found = _lines(spark, path)
    return (without_headers(found) if header else found).select(_relative_name(spark, path), "line")


def stream_text_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """The lines of files under ``path`` as a stream, with their ``file``, ``start`` and ``file_name``.

    A file arrives whole in one batch.  Take headers out of each batch by
    `without_headers`; a stream can't look at other rows.
    """
    return _lines(spark, path, files_per_batch).select("*", _relative_name(spark, path))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record, given lines in file order and whether their piece starts ``inside`` quotes."""
    names = ["file", "start", "first", "opens", "line"]
    piece, held, is_inside, is_first, goes_on = None, [], False, False, False

    def held_part() -> Iterator[pa.RecordBatch]:
        """The record that is still open where its piece ends."""
        if held:
            row = [*piece, is_first, not goes_on, "\n".join(x for lines in held for x in lines.to_pylist())]
            yield pa.RecordBatch.from_pydict(dict(zip(names, [[value] for value in row], strict=True)))

    for batch in batches:
        lines, files, starts, inside = batch.columns
        changes = pc.or_(
            pc.not_equal(starts.slice(1), starts.slice(0, len(starts) - 1)),
            pc.not_equal(files.slice(1), files.slice(0, len(files) - 1)),
        )
        for a, b in pairwise([0, *(np.flatnonzero(changes) + 1).tolist(), len(lines)]):
            if (files[a].as_py(), starts[a].as_py()) != piece:
                yield from held_part()
                piece, held = (files[a].as_py(), starts[a].as_py()), []
                is_inside = goes_on = inside[a].as_py()
                is_first = piece[1] == 0
            part = lines.slice(a, b - a)
            quotes = np.cumsum(pc.count_substring(part, '"').to_numpy()) + is_inside
            ends = np.flatnonzero(quotes % 2 == 0) + 1
            if len(ends):
                offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                records = pc.binary_join(pa.ListArray.from_arrays(offsets, part.slice(0, ends[-1])), "\n")
                if held:
                    opening = "\n".join(x for earlier in held for x in earlier.to_pylist())
                    records = pa.concat_arrays([pa.array([f"{opening}\n{records[0]}"]), records.slice(1)])
                n = len(records)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(piece[0], n),
                        pa.repeat(piece[1], n),
                        pa.array(np.arange(n) < is_first),
                        pa.array([False if goes_on else None, *[None] * (n - 1)], pa.bool_()),
                        records,
                    ],
                    names,
                )
                held, is_first, goes_on = [], False, False
                part = part.slice(ends[-1])
            if len(part):
                held.append(part)
            is_inside = bool(quotes[-1] % 2)
    yield from held_part()


def _join_parts(parts: DataFrame) -> DataFrame:
    """Put records together that the edges of pieces cut: a part that opens one, and all up to the next such part."""
    order = Window.partitionBy("file").orderBy("start", "opens")
    numbered = parts.withColumn("number", F.sum(F.col("opens").cast("int")).over(order))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("start", "opens", "line"))), lambda part: part["line"])
    return (
        numbered.groupBy("file", "number")
        .agg(F.bool_or("first").alias("first"), F.array_join(texts, "\n").alias("line"))
        .drop("number")
    )


def read_text_records(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Like `read_text_lines`, but a line break between double quotes doesn't end a row.

    Whether a piece of a large file starts between quotes follows from the
    number of quotes in all pieces before it, so these are counted first.  Each
    piece then joins its own lines; only records cut by the edge of a piece are
    put together by a shuffle.  A quote that is never closed reaches to the end
    of its file.
    """
    lines = _lines(spark, path)
    quotes = F.char_length("line") - F.char_length(F.replace("line", F.lit('"'), F.lit("")))
    pieces = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("start"))
    pieces = pieces.select(
        "file", "start", ((so_far - F.col("quotes")) % 2 == 1).alias("inside"), (so_far % 2 == 1).alias("unfinished")
    )
    pieces = write_version(pieces.filter("inside OR unfinished"), new_run_dir(spark, "pieces-cut-in-quotes"))
    # One short row for every piece read (128 MB unless set otherwise), so this is small enough to broadcast.
    rows = lines.join(F.broadcast(pieces), ["file", "start"], "left")
    found = rows.select("line", "file", "start", F.coalesce("inside", F.lit(False))).mapInArrow(_join_lines, RECORD)
    records = found.filter("opens IS NULL").select("file", "first", "line")
    if not pieces.isEmpty():
        records = records.unionByName(_join_parts(found.filter("opens IS NOT NULL")))
    if header:
        records = records.filter(~F.col("first"))
    return records.select(_relative_name(spark, path), "line")
