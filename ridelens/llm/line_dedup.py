"""Remove lines that repeat across documents, keeping each in its first document.

Every text is split at line breaks and each line reduced to a key: white space
stripped at both ends, A-Z lower-cased, hashed to 128 bits.  Distinct documents
are counted per key, and a key found in enough documents loses its lines
everywhere except in the smallest document id that holds it.  Only hashes and
positions travel; the kept lines are put together again by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelens.llm.common import LAST_ID, ascii_lower, lookup, saved
from ridelens.sources.parquet import read_table

WHITE_SPACE = " \t\n\x0b\f\r"

#: What `unrepeated_lines` returns, in DuckDB SQL over the view `documents`.
UNREPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents),
keyed AS (
  SELECT *, trim(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                 ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS key
  FROM lines),
repeated AS (
  SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10
  GROUP BY key HAVING count(DISTINCT doc_id) >= 2),
marked AS (
  SELECT k.*, r.key IS NOT NULL AND k.doc_id <> r.first_id AS dropped
  FROM keyed k LEFT JOIN repeated r ON k.key = r.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Return ``doc_id``, ``kept_text``, ``n_lines`` (before) and ``n_dropped`` for every row.

    A null or empty text is one empty line.  Keys shorter than ``min_chars``
    code points are never dropped.  Rows without an id count as one document
    that comes after all others; rows that repeat an id and its text get the
    same result.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), text.alias("text"))
    docs = docs.withColumn("tag", F.xxhash64("text"))

    key = F.btrim("line", F.lit(WHITE_SPACE))
    lines = (
        docs.select("id", "tag", F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("pos", "line"))
        .filter(F.char_length(key) >= min_chars)
        .select("id", "tag", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
    )
    lines = saved(lines, "line-keys")
    repeated = (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("id").alias("docs"), F.min("id").alias("first_id"), F.count("*").alias("n"))
        .filter(F.col("docs") >= min_documents)
        .drop("docs")
    )
    dropped = (
        lookup(lines, saved(repeated, "repeated-lines"), ["h1", "h2"], "n")
        .filter(F.col("id") != F.col("first_id"))
        .groupBy("id", "tag")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    # The lines are split below the join: above it, the lambda would split the text once per line.
    whole = docs.select("doc_id", "id", "tag", F.split("text", "\n").alias("lines"))
    kept = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>"))
    )
    return (
        whole.join(dropped, ["id", "tag"], "left")
        .select("doc_id", "lines", kept.alias("kept"))
        .select(
            "doc_id",
            F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("kept_text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the digest of the text that stays."""
    out = drop_repeated_lines(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
