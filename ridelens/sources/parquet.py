"""Parquet inputs: whole tables under a folder or any URI."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Read every Parquet file under ``uri`` (local path, HDFS or ``s3a://``)."""
    return spark.read.parquet(uri)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(folder, name))


def load_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stored event table."""
    return read_table(spark, folder, "mobile_events")
