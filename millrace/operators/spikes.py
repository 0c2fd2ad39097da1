"""Detect block spikes: sensor artifacts in which a reading jumps to a false level and soon returns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
)

from millrace.functions.clock import MINUTE, WEEK, interval_index, interval_start
from millrace.functions.numbers import TOLERANCE
from millrace.operators.chunks import in_own_chunk, overlapping_chunks
from millrace.operators.joins import join_lookup_table, shuffle_join
from millrace.session import materialize


@dataclass(frozen=True)
class BlockSpikeRule:
    """Spike detection thresholds. The defaults suit the wave sensor, whose genuine steps stay near 21 cm."""

    jump: float = 30.0
    return_within: float = 12.0
    longest_step: timedelta = 10 * MINUTE
    longest_block: timedelta = 60 * MINUTE


SENSOR_RULE = BlockSpikeRule()


def flag_block_spikes(
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    rule: BlockSpikeRule = SENSOR_RULE,
    chunk: timedelta = WEEK,
) -> DataFrame:
    """Add a ``spike`` flag. Readings must be on whole minutes and unique per key and minute. They are read twice."""
    candidates = materialize(
        find_candidate_blocks(readings, keys, time_col, value_col, rule, chunk)
    )
    return flag_blocks(
        readings,
        select_non_overlapping_blocks(candidates, keys, rule, chunk),
        keys,
        time_col,
    )


def find_candidate_blocks(
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    rule: BlockSpikeRule = SENSOR_RULE,
    chunk: timedelta = WEEK,
) -> DataFrame:
    """Return the keys, ``jump_at`` and ``return_at`` for each jump that has a matching return.

    A jump is a change larger than ``rule.jump`` within ``rule.longest_step``. Its return is the first opposite jump
    to near the previous level, within ``rule.longest_block`` and with no data gap in between. Candidates may overlap.
    """
    window = Window.partitionBy("chunk", *keys).orderBy("minute")
    is_gap = expr(f"minutes > {rule.longest_step // MINUTE}")
    jumps = (
        overlapping_chunks(
            readings,
            time_col,
            before=rule.longest_step,
            after=rule.longest_block,
            chunk=chunk,
        )
        .select(
            "chunk",
            *keys,
            interval_index(time_col, MINUTE).alias("minute"),
            col(value_col).alias("level"),
        )
        .withColumns(
            {
                "earlier": lag("level").over(window),
                "minutes": col("minute") - lag("minute").over(window),
            }
        )
        .where(is_gap | expr(f"abs(level - earlier) > {rule.jump + TOLERANCE!r}D"))
        .withColumn("stretch", count_if(is_gap).over(window))
        .where(~is_gap)
    )
    later_jumps = collect_list(struct("minute", "stretch", "earlier", "level"))
    first_return = expr(
        f"""array_min(filter(later, back -> back.stretch = stretch
                                        AND (back.level > back.earlier) <> (level > earlier)
                                        AND abs(back.level - earlier) <= {rule.return_within + TOLERANCE!r}D).minute)"""
    )
    return (
        jumps.withColumn(
            "later",
            later_jumps.over(window.rangeBetween(1, rule.longest_block // MINUTE)),
        )
        .withColumns(
            {
                "jump_at": interval_start("minute", MINUTE),
                "return_at": interval_start(first_return, MINUTE),
            }
        )
        .where(in_own_chunk("jump_at", chunk) & col("return_at").isNotNull())
        .select(*keys, "jump_at", "return_at")
    )


def select_non_overlapping_blocks(
    candidates: DataFrame,
    keys: Sequence[str],
    rule: BlockSpikeRule = SENSOR_RULE,
    chunk: timedelta = WEEK,
) -> DataFrame:
    """Greedily select, in time order, each candidate that starts after the last selected block ends.

    If a sensor flaps for weeks, the final selection depends on the very first jump. However, the only state
    a chunk inherits is the end minute of the last selected block, which can only overlap its first hour.
    Each chunk therefore computes its exit state for every possible entry state. These small transition
    tables are chained per series, and each chunk then selects its blocks using its actual entry state.
    """
    span = struct(
        interval_index("jump_at", MINUTE).alias("jump"),
        interval_index("return_at", MINUTE).alias("back"),
    )
    chunks = candidates.groupBy(
        *keys, interval_index("jump_at", chunk).alias("chunk")
    ).agg(sort_array(collect_list(span)).alias("spans"))
    initial_state_sql = f"{-(2**62)}L"
    overlap_limit_sql = f"chunk * {chunk // MINUTE} + {rule.longest_block // MINUTE}"
    transitions_sql = f"""transform(
        array_prepend(filter(spans.jump, jump -> jump < {overlap_limit_sql}), {initial_state_sql}),
        entry -> named_struct(
          'entry', entry,
          'exit', aggregate(spans, entry, (busy, span) -> if(span.jump > busy, span.back, busy))))"""
    entry_states_sql = f"""aggregate(
        route,
        array({initial_state_sql}),
        (busy, stop) -> array_append(busy, greatest(
          element_at(busy, -1),
          array_max(filter(stop.exits, way -> way.entry <= element_at(busy, -1))).exit)))"""
    entry_states = (
        chunks.groupBy(*keys)
        .agg(
            expr(
                f"sort_array(collect_list(struct(chunk, {transitions_sql} AS exits))) AS route"
            )
        )
        .selectExpr(
            *keys,
            f"inline(arrays_zip(route.chunk, {entry_states_sql})) AS (chunk, entry)",
        )
    )
    selected_spans_sql = """aggregate(
        spans,
        cast(array() AS array<struct<jump: bigint, back: bigint>>),
        (kept, span) -> if(span.jump > coalesce(try_element_at(kept, -1).back, entry),
                           array_append(kept, span), kept))"""
    return (
        shuffle_join(chunks, entry_states, [*keys, "chunk"])
        .selectExpr(*keys, f"inline({selected_spans_sql})")
        .select(
            *keys,
            interval_start("jump", MINUTE).alias("jump_at"),
            interval_start("back", MINUTE).alias("return_at"),
        )
    )


def flag_blocks(
    readings: DataFrame, blocks: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add a ``spike`` flag for readings within ``[jump_at, return_at)`` of one of the non-overlapping ``blocks``."""
    minutes = sequence(
        interval_index("jump_at", MINUTE), interval_index("return_at", MINUTE) - 1
    )
    spike_minutes = blocks.select(*keys, explode(minutes).alias("minute")).select(
        *keys,
        interval_start("minute", MINUTE).alias(time_col),
        lit(True).alias("spike"),
    )
    flagged_df = join_lookup_table(
        readings, spike_minutes, [*keys, time_col], "left", salts=1
    )
    return flagged_df.selectExpr(*readings.columns, "spike IS NOT NULL AS spike")
