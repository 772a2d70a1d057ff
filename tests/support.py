"""Helpers for comparing results and building small tables."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fantally.sources.tables import SCHEMAS


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table to ``folder`` as Parquet, leaving omitted tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            [_strip_timezone(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )

    def non_floats_first_key(row):
        null_safe_keys = [(value is not None, value) for value in row]
        return [
            (True, 0) if isinstance(key[1], float) else key for key in null_safe_keys
        ], null_safe_keys

    return sorted(rows, key=non_floats_first_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB query's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema} != {expected.schema}"
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert actual.num_rows == expected.num_rows
