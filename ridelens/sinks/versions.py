"""Versions of a table as lists of data files, so that a change rewrites only the files that hold a changed row.

A version is a folder with the list of its files, of which most may lie in
earlier versions, and the files that were written for it.  Versions are never
changed, so readers of an earlier one are not disturbed.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, types as T


def file_path(uri: str) -> str:
    """The path of a file as Spark names it, which encodes it and writes local ones with one slash or three."""
    return unquote(uri.replace("file:///", "file:/", 1))


def data_files(table: DataFrame) -> list[str]:
    """Paths of the files that a table is read from; as many strings as Spark itself keeps to plan the scan."""
    return sorted(map(file_path, table.inputFiles()))


def write_file_list(spark: SparkSession, files: list[str], version: str) -> None:
    """Complete the version at the folder ``version``: it consists of ``files``."""
    spark.createDataFrame([(file,) for file in files], "file string").coalesce(1).write.parquet(f"{version}/files")


def read_files(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """The rows of ``files``."""
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, version: str, schema: T.StructType) -> DataFrame:
    """The rows of the version at the folder ``version``."""
    return read_files(spark, [row.file for row in spark.read.parquet(f"{version}/files").collect()], schema)


def replace_files(table: DataFrame, touched: list[str], changed: DataFrame, version: str) -> None:
    """Write a version of ``table`` in which the rows of the files ``touched`` are replaced by those of ``changed``."""
    spark, kept = table.sparkSession, sorted(set(data_files(table)) - set(touched))
    if touched:
        changed.write.parquet(f"{version}/data")
        kept += data_files(spark.read.schema(changed.schema).parquet(f"{version}/data"))
    write_file_list(spark, kept, version)
