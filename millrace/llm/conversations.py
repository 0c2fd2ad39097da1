"""Group each conversation's turns into ordered parts of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from millrace.operators.joins import LookupTable, join_lookup_table
from millrace.operators.ranking import number_all
from millrace.session import materialize

MAX_TURNS = 512

_TURN_COLUMNS = ("turn", "role", "text")
_COPIES_PER_TASK = 65_536


def split_conversations(turns: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` (0 to ``n_parts`` - 1), with up to ``max_turns`` ``turns`` each.

    Turns are ordered by ``turn`` (nulls first), then ``role`` and ``text``. Null roles and texts are treated as empty,
    and rows with a null id form one conversation. Every row, including duplicates, appears in exactly one part.

    Rows are counted per conversation first. Conversations within the limit then need one shuffle. Longer ones use a
    distributed sort, so no task has to hold more than one part of a conversation at a time.
    """
    normalized = turns.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conversation"),
        col("turn").cast("long").alias("turn"),
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    turn_counts = normalized.groupBy("conversation").count()
    oversized = LookupTable(
        turn_counts.where(col("count") > max_turns).drop("count"), ["conversation"]
    )
    if not oversized.size:
        return _collect_turns(normalized.selectExpr("*", "0L AS part", "1L AS n_parts"))
    single_part = oversized.attach_to(normalized, "left_anti").selectExpr(
        "*", "0L AS part", "1L AS n_parts"
    )
    return _collect_turns(single_part).union(
        _collect_turns(
            _assign_parts(oversized.attach_to(normalized, "left_semi"), max_turns)
        )
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*_TURN_COLUMNS))).alias("turns")
    parts = turns.groupBy(col("conversation.id").alias("conv_id"), "part", "n_parts")
    return parts.agg(sorted_turns)


def _assign_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Duplicate rows are numbered so the sort can spread them across partitions."""
    copies = (
        turns.groupBy("conversation", *_TURN_COLUMNS)
        .count()
        .withColumn(
            "copy", expr(f"explode(sequence(0, count - 1, {_COPIES_PER_TASK}))")
        )
        .repartition("conversation", *_TURN_COLUMNS, "copy")
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(copy, least(copy + {_COPIES_PER_TASK}, count) - 1))"
            ),
        )
        .drop("count")
    )
    numbered = number_all(materialize(copies), ["conversation", *_TURN_COLUMNS, "copy"])
    conversation_stats = numbered.groupBy("conversation").agg(
        F.min("row_no").alias("first_no"),
        expr(f"(count(*) - 1) div {max_turns} + 1 AS n_parts"),
    )
    joined = join_lookup_table(numbered, conversation_stats, ["conversation"])
    return joined.withColumn("part", expr(f"(row_no - first_no) div {max_turns}"))
