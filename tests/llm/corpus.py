"""Helpers for building small test corpora. All text is synthetic and meaningless."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SYLLABLES = ("ka", "lo", "mi", "ré", "tu", "san", "vel", "or", "ñe", "di", "bru", "est")


def prose(seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a single line of sentences made of random pseudo-words."""
    rng, sentences = Random(str(seed)), []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(5, 14))
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 3)))
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        n_words -= sentence_length
    return " ".join(sentences)


def junk(seed: int, n_words: int) -> str:
    """Generate one of four kinds of deliberately corrupted text, selected by ``seed``."""
    words = prose(seed, n_words).split()
    return (
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(words[:1] * n_words),
    )[seed % 4]


def make_documents(
    spark, texts: Sequence[str | None], **extra_columns: Sequence
) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential ids starting at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3, "doc_id")


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts sorted by ``doc_id``, nulls first."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"]),
    )


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the query input tables as Parquet. Omitted tables are written empty."""
    string_type, long_type = pa.string(), pa.int64()
    schemas = {
        "documents": {
            "doc_id": long_type,
            "text": string_type,
            "lang": string_type,
            "source": string_type,
            "n_chars": long_type,
        },
        "labels": {"doc_id": long_type, "quality": pa.int32()},
        "benchmark": {"item_id": long_type, "text": string_type},
        "pages": {"page_id": long_type, "url": string_type, "html": string_type},
    }
    for name, schema in schemas.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)
