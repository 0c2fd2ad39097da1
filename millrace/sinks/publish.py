"""Overwrite a table or export without exposing partial output.

New data is written to a sibling ``_staging`` directory and moved into place once complete. The previous
data moves to ``_backups``. Nothing is deleted: backup retention is left to the operator.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.location import Location

# By default Spark trims values and escapes quotes with a backslash; exports preserve text exactly, as standard CSV.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS,
    "json": {"ignoreNullFields": "false"},
}


def publish(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with ``df`` in parquet, csv or json format.

    The existing data is preserved on failure.
    """
    target = Location(df.sparkSession, path)
    target_exists = recover_from_backup(df.sparkSession, path)
    staged = target.parent / f"_staging/{uuid.uuid4().hex}"
    df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format]).partitionBy(
        *partition_by
    ).save(str(staged))
    if target_exists:
        last_backup = _get_backup_dir(target).last_child()
        target.move_to(
            _get_backup_dir(target)
            / f"{int(last_backup.name) + 1 if last_backup else 1:09d}"
        )
    try:
        staged.move_to(target)
    except Exception:
        recover_from_backup(df.sparkSession, path)
        raise


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a Parquet table and return a DataFrame that reads it back."""
    publish(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def publish_per_site(df: DataFrame, path: str, sort_col: str) -> None:
    """Publish one sorted CSV file per ``site_id=<n>`` partition. The row count per site must be bounded."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    publish(
        df.repartition(parallelism, "site_id").sortWithinPartitions(
            "site_id", sort_col
        ),
        path,
        "csv",
        ["site_id"],
    )


def recover_from_backup(spark: SparkSession, path: str) -> bool:
    """Restore the latest backup if a publish was interrupted between its two moves. Return whether ``path`` exists."""
    target = Location(spark, path)
    if not target.exists() and (backup := _get_backup_dir(target).last_child()):
        backup.move_to(target)
    return target.exists()


def read_published(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame | None:
    """Read a published Parquet table, or return None if it was never published."""
    return (
        spark.read.schema(schema).parquet(path)
        if recover_from_backup(spark, path)
        else None
    )


def read_published_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a published CSV export, failing if its columns don't match ``schema``."""
    # With Spark's default nullValue, a quoted empty string would also be read as null.
    options = {
        **CSV_OPTIONS,
        "nullValue": "\0",
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def _get_backup_dir(target: Location) -> Location:
    return target.parent / f"_backups/{target.name}"
