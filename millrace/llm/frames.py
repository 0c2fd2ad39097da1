"""DataFrame helpers that isolate a caller's columns from an operator's working columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, xxhash64

from millrace.location import Location, ManagedFolders
from millrace.session import scratch_folder, get_shared_dir

ROW_KEY = ("key_id", "key_text")

_PASSTHROUGH_PREFIX = "given column "
_FOLDER_FACTORY: ContextVar[Callable[[SparkSession], str]] = ContextVar("new_folder")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns, which are never null and distinguish rows even with duplicate or missing IDs."""
    id_col = coalesce(col("doc_id").cast("long"), xxhash64(lit("no id"), "text"))
    return [id_col.alias(ROW_KEY[0]), F.hash("text").alias(ROW_KEY[1])]


def stash_columns(docs: DataFrame, *working_cols: Column) -> DataFrame:
    """Append the working columns and give all input columns a reserved prefix to avoid name collisions."""
    combined_df = docs.select("*", *working_cols)
    stashed_names = [
        f"{_PASSTHROUGH_PREFIX}{index}:{name}"
        for index, name in enumerate(docs.columns)
    ]
    return combined_df.toDF(*stashed_names, *combined_df.columns[len(stashed_names) :])


def restore_columns(stashed_df: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`stash_columns` and add ``results``, each replacing any columns of the same name."""
    pending, columns = dict(results), []
    for stashed_name in (
        name for name in stashed_df.columns if name.startswith(_PASSTHROUGH_PREFIX)
    ):
        name = stashed_name.partition(":")[2]
        if name.lower() not in results:
            columns.append(col(f"`{stashed_name.replace('`', '``')}`").alias(name))
        elif name.lower() in pending:
            columns.append(pending.pop(name.lower()).alias(name.lower()))
    return stashed_df.select(
        *columns, *(column.alias(name) for name, column in pending.items())
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, even if a downstream filter uses a field."""
    expanded_df = stash_columns(docs, inline(array(struct_col)))
    return restore_columns(
        expanded_df,
        **{name: col(name) for name in expanded_df.columns[len(docs.columns) :]},
    )


def sample_by_hash(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return up to ``limit`` distinct rows with the lowest values of the 64-bit ``hash_col``.

    A prefilter keeps about twice that many rows, so the sort input doesn't grow with the number of tasks.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    if fraction < 1:
        df = df.where(hash_col < int((fraction - 0.5) * 2**64))
    return df.distinct().orderBy(hash_col).limit(limit)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables written in this block. Write or collect results before exiting."""
    managed_folders = ManagedFolders(Location(spark, get_shared_dir(spark)))
    folder_names = []

    def create_folder(_: SparkSession) -> str:
        folder = managed_folders.new("run")
        folder_names.append(folder.name)
        return str(folder)

    reset_token = _FOLDER_FACTORY.set(create_folder)
    try:
        yield
    finally:
        _FOLDER_FACTORY.reset(reset_token)
        for name in folder_names:
            managed_folders.discard(name)


def new_work_folder(spark: SparkSession) -> str:
    """Return a new folder in the shared directory. Outside :func:`intermediate_tables`, it is never cleaned up."""
    return _FOLDER_FACTORY.get(scratch_folder)(spark)


def write_intermediate(df: DataFrame) -> DataFrame:
    """Materialize a large intermediate result as Parquet in the shared directory and return a columnar scan of it."""
    spark = df.sparkSession
    folder = new_work_folder(spark)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
