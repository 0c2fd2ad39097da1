"""Pages are passed to Python UDFs in small Arrow batches, regardless of the number of pages per task."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from millrace.sources.tables import Tables
from tests.tables import make_live_page, utc, write_tables


def test_page_batches_are_limited_by_byte_size(spark, tmp_path):
    @arrow_udf("bigint")
    def get_batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.array([pages.nbytes] * len(pages))

    # Synthetic blank pages, 30 MB in total.
    pages = [
        {**make_live_page(n, utc("2024-01-01T00:00")), "html": " " * 100_000}
        for n in range(300)
    ]
    pages_df = Tables(
        spark.newSession(), write_tables(tmp_path, gauge_pages=pages)
    ).gauge_pages
    sizes = [size for (size,) in pages_df.select(get_batch_bytes("html")).collect()]
    assert len(sizes) == 300 and max(sizes) < 5_000_000
