"""Table writes.

Tables are folders of Parquet files.  An append adds one new sub-folder
``load_id=<id>`` committed by Spark's file commit protocol, so a stopped
write leaves nothing visible and a rerun never doubles rows.  Updates and
deletes write a whole new version to a new folder and never touch the files
being read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ridelens.schema import EVENT_SCHEMA

HASHED_EVENT_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields) + [T.StructField("col_hash", T.StringType(), True)])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def load_ids(spark: SparkSession, path: str) -> list[str]:
    """Ids of all loads of the table at ``path``, finished or not."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return [name.removeprefix("load_id=") for name in names if name.startswith("load_id=")]


def ensure_table(spark: SparkSession, path: str, schema: T.StructType = HASHED_EVENT_SCHEMA) -> None:
    """Create the table at ``path`` if it is absent: its first load is an empty file with the table's ``schema``."""
    if not load_ids(spark, path):
        append(spark.createDataFrame([], schema), path, "created")


def write_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    """Store a load's row counts as a table of one row."""
    spark.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in counts.items()]).write.parquet(path)


def read_appended(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    schema: T.StructType = HASHED_EVENT_SCHEMA,
    without_load: str | None = None,
) -> DataFrame:
    """All rows of an append-only table (every committed load folder); empty if none yet.

    The schema is given rather than inferred: a write that stopped midway leaves
    a folder without files, which has no rows.  ``without_load`` leaves out one
    load by its id.
    """
    names = columns or schema.fieldNames()
    if not load_ids(spark, path):
        return spark.createDataFrame([], schema).select(*names)
    typed = T.StructType([*schema.fields, T.StructField("load_id", T.StringType())])
    rows = spark.read.schema(typed).option("basePath", path).parquet(path)
    return rows.filter(~F.col("load_id").eqNullSafe(F.lit(without_load))).select(*names)


def append(df: DataFrame, path: str, load_id: str | None = None) -> str:
    """Append ``df`` as one new load folder of the table at ``path``; returns the folder."""
    load_id = load_id or uuid.uuid4().hex
    target = os.path.join(path, f"load_id={load_id}")
    df.write.mode("errorifexists").parquet(target)
    return target


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table version at a new ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Write ``df`` as comma-separated files with a header and a zero-based row index.

    Rows are numbered in ``order`` without collecting them: the sorted data is
    checkpointed, each partition's row count is taken (one small row per
    partition), and a partition's first index is the sum of the counts before
    it.  The target folder is overwritten.  Returns the files read back.
    """
    from ridelens.runtime import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).checkpoint()
    x = sorted_df.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    sizes = x.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_offset", F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n"))
    # One row per partition: bounded by the partition count, so it is broadcast.
    x = x.join(F.broadcast(sizes), "_pid")
    idx = (F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)).alias("row_index")
    text = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            frac = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
            c = F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(frac)
        text.append(c.cast("string").alias(f.name))
    out = x.select(idx, *text).withColumnRenamed("row_index", "")
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return read_export_csv(spark, path, df.schema)


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`export_csv` back into ``row_index`` plus ``schema``."""
    text_schema = T.StructType(
        [T.StructField("_c0", T.LongType())] + [T.StructField(f.name, T.StringType()) for f in schema.fields]
    )
    # A quoted empty field is an empty string and an unquoted one is NULL; the
    # reader maps both to NULL unless quoted-empty reads as a marker first.
    marker = "\u0000"
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("emptyValue", marker)
        .schema(text_schema)
        .csv(path)
    )
    cols = [F.col("_c0").alias("row_index")]
    for f in schema.fields:
        c = F.when(F.col(f.name) == marker, F.lit("")).otherwise(F.col(f.name))
        cols.append(c.try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType) else c)
    return raw.select(*cols)
