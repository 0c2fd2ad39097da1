"""Batch and streaming readers for saved pages and JSON files.

Metadata is encoded in the file path, either as directories or as a file name prefix:
``site_id=7/report.html`` or ``site_id=7,upload_id=12,uploaded_at=1700000000000000,report.html``. The timestamp is in
epoch microseconds and defaults to the file's modification time. The upload ID defaults to a hash of the site and
content, so copies count as the same upload. Spark ignores names that start with a dot or an underscore: write a file
under such a name and rename it when it is complete.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    timestamp_micros,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from millrace.operators.joins import shuffle_join
from millrace.operators.merge import union_all

# Larger files don't fit in a JVM string.
MAX_FILE_BYTES = 2**30 - 8

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_files(
    reader: DataFrameReader | DataStreamReader, path: str, site_id: int | None = None
) -> DataFrame:
    """Read a file, or a directory recursively, as ``wave_uploads`` rows with the file path as ``file_name``.

    ``file_bytes`` is the file size. ``site_id`` is the default for paths without a site; if both are missing,
    ``fault`` is no_site.
    """
    files = _scan(reader, path).where(col("length") <= MAX_FILE_BYTES)
    site = coalesce(_extract_path_number("site_id"), lit(site_id).cast("long"))
    uploaded_at = coalesce(
        timestamp_micros(_extract_path_number("uploaded_at")),
        "_metadata.file_modification_time",
    )
    explicit_id = when(site.isNotNull(), _extract_path_number("upload_id"))
    return files.select(
        coalesce(explicit_id, xxhash64(site, "content")).alias("upload_id"),
        site.alias("site_id"),
        uploaded_at.alias("uploaded_at"),
        _decode_file_uri("_metadata.file_path").alias("file_name"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
        col("_metadata.file_size").alias("file_bytes"),
        when(site.isNull(), "no_site").alias("fault"),
    )


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """List the empty or oversized files that :func:`read_files` skips, with their ``fault``. No content is read.

    Spark lists empty files, but never scans them.
    """
    files = _scan(spark.read, path)
    paths = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    sizes = files.select(
        _decode_file_uri("_metadata.file_path").alias("path"), "length"
    )
    joined = shuffle_join(
        paths.withColumn("path", _decode_file_uri("path")), sizes, ["path"], "left"
    )
    return joined.where(isnull("length") | (col("length") > MAX_FILE_BYTES)).select(
        xxhash64("path").alias("upload_id"),
        _extract_path_number("site_id").alias("site_id"),
        col("path").alias("file_name"),
        expr("if(length IS NULL, 'empty_file', 'too_large') AS fault"),
    )


def deduplicate_uploads(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and keep the earliest file for each ``upload_id``."""
    uploads = union_all(*dfs)
    other_cols = [
        name for name in uploads.columns if name not in ("upload_id", "uploaded_at")
    ]
    earliest = F.min(struct("uploaded_at", *other_cols))
    return (
        uploads.groupBy("upload_id")
        .agg(earliest.alias("file"))
        .select("upload_id", "file.*")
    )


def _scan(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
    return (
        reader.format("binaryFile").schema(_FILE_SCHEMA).options(**options).load(path)
    )


def _extract_path_number(key: str) -> Column:
    return regexp_extract("path", rf"^.*[/,]{key}=(-?\d+)[/,]", 1).try_cast("long")


def _decode_file_uri(uri_col: str) -> Column:
    return url_decode(
        replace(regexp_replace(uri_col, r"^(\w+):///", "$1:/"), lit("+"), lit("%2B"))
    )
