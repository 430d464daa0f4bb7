"""Compare a query's rows with SQL over one Parquet table."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.compare import normalise, same_rows


def assert_same_as_sql(found: DataFrame, sql: str, path: str) -> None:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {Path(path).stem} AS SELECT * FROM read_parquet('{path}')")
    wanted = connection.execute(sql)
    columns = [c[0] for c in wanted.description]
    assert same_rows(normalise(found.select(*columns).collect()), normalise(wanted.fetchall()))
