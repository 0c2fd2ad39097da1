"""Helpers for comparing query results with their reference SQL and with each other."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.clock import LOCAL_ZONE
from millrace.queries import sql
from millrace.sources.tables import SCHEMAS


def run_sql_query(query_name: str, folder: str, *extra_sql_paths: Path) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = f"{folder}/{table_name}.parquet"
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(
            connection.sql(sql.build_statement(query_name, *extra_sql_paths)).arrow()
        )


def table(query_name: str, folder: str) -> pd.DataFrame:
    """Return the result of a query's reference SQL as a pandas DataFrame."""
    return to_pandas(run_sql_query(query_name, folder))


def to_local_time(timestamps: pd.Series) -> pd.Series:
    """Convert naive UTC timestamps to the local time zone."""
    return timestamps.dt.tz_localize("UTC").dt.tz_convert(LOCAL_ZONE)


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to pandas, with timestamps as naive UTC and nested values as strings."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = {}
    for name, column in zip(arrow_table.column_names, arrow_table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_nested(column.type):
            column = pa.array(
                [repr(value) for value in column.to_pylist()], pa.string()
            )
        columns[name] = column
    return pa.table(columns).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and rounding error. Null and NaN are distinct."""
    actual_pdf, expected_pdf = (
        _to_sorted_frame(result) for result in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual_pdf, expected_pdf, check_dtype=False, rtol=1e-7, atol=1e-8
    )


def _to_sorted_frame(result: DataFrame | pa.Table) -> pd.DataFrame:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    float_columns = [
        field.name for field in arrow_table.schema if pa.types.is_floating(field.type)
    ]
    pdf = to_pandas(arrow_table)
    null_flags = pd.DataFrame(
        {
            f"{name} is null": arrow_table[name].is_null().to_numpy()
            for name in float_columns
        }
    )
    sort_columns = [
        name for name in pdf.columns if name not in float_columns
    ] + float_columns
    sorted_index = (
        pdf.round({name: 6 for name in float_columns}).sort_values(sort_columns).index
    )
    return pd.concat([pdf, null_flags], axis=1).loc[sorted_index].reset_index(drop=True)
