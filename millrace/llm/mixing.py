"""Mix sources to target weights using Poisson resampling of documents."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from millrace.functions.columns import with_pushdown_barrier
from millrace.llm.frames import (
    stash_columns,
    shuffle_partitions,
    text_or_empty,
    restore_columns,
)
from millrace.operators.joins import BROADCAST_CELLS, skew_join
from millrace.session import materialize

# Document copies are generated in blocks of this size. If any rate exceeds it, blocks are repartitioned across tasks.
COPIES_PER_BLOCK = 256

# Target text size per sort partition. The partition count is raised above the session setting if needed.
BYTES_PER_PARTITION = 256 * 1024 * 1024

_SOURCE = ["has_source", "source"]


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute each source's text size (``n_bytes``), target ``share`` and the mean repetition ``rate`` to reach it.

    See :func:`mix_sources` for the arguments.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    source_stats = docs.groupBy(col("source").cast("string").alias("source")).agg(
        count("*").alias("count"), F.sum(octet_length(text_or_empty())).alias("n_bytes")
    )
    weight = (
        F.pow("n_bytes", lit(exponent))
        if weights is None
        else _configured_weight(weights)
    )
    source_stats = materialize(
        source_stats.withColumn(
            "weight", when(col("n_bytes") > 0, weight).otherwise(0.0)
        )
    )
    total_bytes, total_weight = source_stats.agg(
        F.sum("n_bytes"), F.sum("weight")
    ).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_bytes or 0)) / greatest("n_bytes", lit(1))
    return source_stats.select(
        "source", "count", "n_bytes", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    broadcast_cells: int = BROADCAST_CELLS,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share of the text, and shuffle the result.

    ``weights`` sets the relative shares, and unlisted sources get zero weight. By default, a source's weight is its
    size in bytes raised to ``exponent``. The expected output size is ``epochs`` times the input size in bytes.

    Copy counts are drawn from a Poisson distribution with the source's rate, by inverse transform sampling on a hash
    of the seed, id and text. Results are therefore deterministic across partitionings and retries. Returns one row
    per copy with ``rate``, ``n_copies``, ``copy`` (zero-indexed) and ``shuffle_key``, globally sorted by that key.

    A null source is treated as its own source. Null text counts as zero bytes, and zero-byte sources are dropped.
    Duplicate rows get the same copy count and shuffle keys, so deduplicate first to avoid adjacent duplicates.
    Texts are never split or truncated. Existing columns with an output column's name are overwritten.
    The output is empty if the input is empty or all weights are zero.
    """
    rates = compute_repetition_rates(docs, weights, exponent, epochs).select(
        *_source_key(), "count", "n_bytes", "rate"
    )
    expected_bytes = rates.agg(F.sum(col("rate") * col("n_bytes"))).first()[0] or 0
    cdf_tables = materialize(_poisson_tables(rates.where(col("rate") > 0)))
    n_cells, max_rate = cdf_tables.agg(F.sum(size("cdf")), F.max("rate")).first()

    keyed_docs = stash_columns(
        docs, *_source_key(), xxhash64(lit(seed), "doc_id", "text").alias("draw")
    )
    if (n_cells or 0) <= broadcast_cells:
        keyed_docs = keyed_docs.join(broadcast(cdf_tables), _SOURCE)
    else:
        keyed_docs = skew_join(keyed_docs, cdf_tables, _SOURCE, counts=rates)
    quantile = (shiftrightunsigned("draw", 12) + 0.5) / float(2**52)
    n_copies = col("fewest") + size(
        F.filter("cdf", lambda cum_prob: cum_prob < quantile)
    )
    sampled_docs = keyed_docs.withColumn(
        "n_copies", with_pushdown_barrier(n_copies)
    ).where("n_copies > 0")

    last_copy = col("n_copies") - 1
    blocks = sampled_docs.withColumn(
        "first", explode(sequence(lit(0), last_copy, lit(COPIES_PER_BLOCK)))
    )
    if (max_rate or 0) > COPIES_PER_BLOCK:
        blocks = blocks.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "draw", "first"
        )
    copies = blocks.withColumn(
        "copy",
        explode(
            sequence("first", least(col("first") + (COPIES_PER_BLOCK - 1), last_copy))
        ),
    )
    output_cols = {name: col(name) for name in ("rate", "n_copies", "copy")}
    return _sort_by_shuffle_key(
        restore_columns(copies, **output_cols, shuffle_key=xxhash64("draw", "copy")),
        expected_bytes,
    )


def _sort_by_shuffle_key(copies: DataFrame, n_bytes: float) -> DataFrame:
    """Range-partition and sort by ``shuffle_key``. The key is a uniform hash, so range bounds need no sampling."""
    n_partitions = max(
        shuffle_partitions(copies.sparkSession),
        math.ceil(n_bytes / BYTES_PER_PARTITION),
    )
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + 2**31) * n_partitions, 32
    ).cast("int")
    return copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF, starting at ``fewest`` copies and covering every count that can be sampled.

    The PMF is computed from ratios of consecutive terms, because exp(-rate) underflows for large rates.
    """
    margin = 9 * sqrt("rate") + 15
    support = sequence(
        greatest(floor(col("rate") - margin), lit(0)), ceil(col("rate") + margin)
    )
    source_window = Window.partitionBy(*_SOURCE)
    cumulative_window = source_window.orderBy("k")
    mass = exp(F.sum(log(col("rate") / greatest("k", lit(1)))).over(cumulative_window))
    return (
        rates.withColumn("k", explode(support))
        .withColumn("mass", mass)
        .withColumn(
            "cdf",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy(*_SOURCE, "rate")
        .agg(F.min("k").alias("fewest"), sort_array(collect_list("cdf")).alias("cdf"))
    )


def _source_key() -> list[Column]:
    source = col("source").cast("string")
    return [
        source.isNotNull().alias("has_source"),
        coalesce(source, lit("")).alias("source"),
    ]


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    map_args = [
        lit(arg)
        for name, weight in weights.items()
        if name is not None
        for arg in (name, float(weight))
    ]
    source_weight = try_element_at(
        create_map(*map_args).cast("map<string,double>"), col("source")
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        coalesce(source_weight, lit(0.0))
    )
