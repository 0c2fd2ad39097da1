"""Pipeline that turns raw documents into one shuffled epoch of training text.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Null text is treated as empty, IDs may be null or duplicated,
and empty input produces empty output. See each stage's operator for how it handles long texts, ties and duplicate rows.

Usage: ``python corpus_pipeline.py SOURCE OUTPUT [--resume]``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, octet_length

from millrace.llm import decontamination, mixing, rule_ensemble, simhash, site_lines
from millrace.llm.frames import (
    intermediate_tables,
    stash_columns,
    text_or_empty,
    restore_columns,
)
from millrace.llm.queries import fit_quality_model, read_table
from millrace.location import Location
from millrace.operators.joins import repartition_if_small
from millrace.operators.merge import union_all
from millrace.session import build_session, configure_shuffle_partitions, scratch_folder
from millrace.sinks.publish import publish, publish_table

# A source spans many sites, so boilerplate appears in a smaller fraction of its documents than for a single host.
SOURCE_BOILERPLATE_RATIO = 0.02


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the rule ensemble. Keep all documents if there are no training labels."""
    docs = repartition_if_small(docs)
    scored_df = rule_ensemble.score_quality(
        stash_columns(docs, col("text")), fit_quality_model(docs, sf_dir)
    )
    return restore_columns(scored_df.where(col("predicted") == 1))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are frequent within a source and recompute ``n_chars``. No documents are dropped."""
    pages_df = stash_columns(docs, col("text"), col("source"))
    cleaned_df = site_lines.drop_site_boilerplate(
        pages_df, col("source"), SOURCE_BOILERPLATE_RATIO
    )
    return restore_columns(
        cleaned_df, text=col("text"), n_chars=length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest ID per cluster of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks_df = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks_df)


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample documents to weight each source by the square root of its size, then shuffle them globally."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_and_shuffle),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, *, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage writes Parquet to a new directory named after it, under ``output`` or the session's scratch directory,
    which the next stage reads. The directory appears only once the write is complete. With ``resume``, an interrupted
    run continues after its last completed stage; the input must not have changed in the meantime.
    """
    output = output or scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    stage_completed = [
        Location(spark, f"{output}/{name}").exists() for name, _ in STAGES
    ]
    if any(stage_completed) and not resume:
        raise FileExistsError(
            f"{output} holds stages of another run; resume it or choose a new folder"
        )
    for step, (name, stage) in enumerate(STAGES, 1):
        if not all(stage_completed[:step]):
            with intermediate_tables(spark):
                publish(stage(spark, docs, sf_dir), f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def stage_sizes(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Compute ``n_documents`` and text ``n_bytes`` per ``source`` for the input (``step`` 0) and after each ``stage``.

    Use this to find the stage at which a source loses text. Sources with no remaining documents are omitted.
    """
    tables = {"input": read_table(spark, sf_dir, "documents")}
    tables |= {name: spark.read.parquet(f"{output}/{name}") for name, _ in STAGES}
    stage_dfs = (
        docs.select(lit(step).alias("step"), lit(name).alias("stage"), "source", "text")
        for step, (name, docs) in enumerate(tables.items())
    )
    return (
        union_all(*stage_dfs)
        .groupBy("step", "stage", "source")
        .agg(
            count("*").alias("n_documents"),
            F.sum(octet_length(text_or_empty())).alias("n_bytes"),
        )
    )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline, write :func:`stage_sizes` under ``reports`` in the output, and print each stage's totals."""
    parser = argparse.ArgumentParser(
        description="From raw documents to one shuffled epoch of training text."
    )
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder that gets each stage's documents")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last complete stage in the output",
    )
    parser.add_argument("--master", help="Spark master; local by default")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    options = parser.parse_args(arguments)

    spark = spark or build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    configure_shuffle_partitions(spark, options.source)
    run(spark, options.source, options.output, resume=options.resume)
    sizes_df = publish_table(
        stage_sizes(spark, options.source, options.output),
        f"{options.output}/reports/stage_sizes",
    )
    totals_df = sizes_df.groupBy("step", "stage").agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_bytes"))
    )
    totals_df.orderBy("step").show(truncate=False)


if __name__ == "__main__":
    main()
