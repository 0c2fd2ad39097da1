"""Repair conversation structure with minimum-cost edits and record an audit trail.

A well-formed conversation is empty, or has an optional system turn followed by user/assistant pairs. Roles are
matched by their first letter. The *edit lattice* has a node for each (rows consumed, grammar state) pair and an edge
for each edit. :mod:`lattice` finds the shortest path through it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, size, struct

from millrace.llm import batches
from millrace.llm.conversations import MAX_TURNS, split_conversations
from millrace.llm.lattice import find_shortest_path
from millrace.operators.joins import shuffle_join
from millrace.operators.merge import union_all
from millrace.session import materialize

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

# Grammar states, the states a conversation may end in, and each state's (expected role, next state).
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
ACCEPTING_STATES = (START, AFTER_ASSISTANT)
EXPECTED_TRANSITIONS = (
    ("user", AFTER_USER),
    ("user", AFTER_USER),
    ("assistant", AFTER_ASSISTANT),
    ("user", AFTER_USER),
)

_PART_COLUMNS = ("conv_id", "part", "n_parts")
_PART_SCHEMA = "conv_id long, part long, n_parts long"
_SCHEMA = (
    f"{_PART_SCHEMA}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<turn: long, role: string, text: string>>"
)
_STATE_PATHS_SCHEMA = f"{_PART_SCHEMA}, passages array<struct<entry: int, exit: int, cost: long, via: array<int>>>"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for truncated rows that aren't deleted. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), max_turns: int = MAX_TURNS
) -> DataFrame:
    """Diagnose and repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row is assigned the first fault that applies: ``blank`` (whitespace only), ``duplicate`` (same role and text
    as an earlier row) or ``truncated`` (no sentence-ending punctuation). The result counts these faults, ``gaps`` in
    the turn numbers (capped at 2**63 - 1) and ``illegal`` pairs of adjacent roles. ``audit`` lists the edits in order,
    one letter each: Keep, Rerole, Delete or Insert (an empty, unnumbered turn). ``cost`` is the total edit cost and
    ``turns`` holds the repaired turns. Cost ties go to the lexicographically smallest audit string.

    Returns one row per conversation, except that conversations longer than ``max_turns`` are processed and returned
    in ``n_parts`` parts. Their repair is still globally optimal: sum the metrics, and concatenate audits and turns in
    ``part`` order.

    Rows are ordered by ``turn`` (nulls first), then role and text. Null roles and texts are treated as empty, and rows
    with a null id form one conversation. Texts are never truncated, and repeated rows count as duplicates. Other
    columns are ignored, so their names can't conflict. Empty input produces empty output.
    """
    if max_turns < 2:
        raise ValueError("max_turns must be at least 2")
    parts = split_conversations(turns, max_turns)
    repair = partial(
        _repair_partition, costs=costs, fields=batches.to_arrow_struct(_SCHEMA)
    )
    split_parts = parts.where("n_parts > 1")
    if split_parts.isEmpty():
        return parts.mapInArrow(repair, _SCHEMA)
    split_parts = _with_prior_context(split_parts)
    compute_paths = partial(
        _compute_part_paths,
        costs=costs,
        fields=batches.to_arrow_struct(_STATE_PATHS_SCHEMA),
    )
    routed = _join_parts(
        split_parts,
        _route(split_parts.mapInArrow(compute_paths, _STATE_PATHS_SCHEMA), max_turns),
    )
    return union_all(
        *(df.mapInArrow(repair, _SCHEMA) for df in (parts.where("n_parts = 1"), routed))
    )


class _LatticeStep(NamedTuple):
    """The lattice edges that start at one position.

    ``leaving`` indexes all edges by source state. ``staying`` (non-advancing edges) and ``arriving`` (advancing edges)
    are indexed by target state.
    """

    leaving: list[list[tuple[int, int, str]]]
    staying: list[list[tuple[int, int, str]]]
    arriving: list[list[tuple[int, int, str]]]

    @classmethod
    def of(cls, edges: Sequence[tuple[int, int, bool, int, str]]) -> _LatticeStep:
        """Build a step from (source state, target state, advances, cost, label) tuples."""
        step = cls(*([[] for _ in STATES] for _ in cls._fields))
        for source, target, advances, cost, label in edges:
            edge = (advances * len(STATES) + target - source, cost, label)
            step.leaving[source].append(edge)
            (step.arriving if advances else step.staying)[target].append(edge)
        return step


def _find_best_path(
    steps: Sequence[_LatticeStep], entry: int, exits: Sequence[int]
) -> tuple[int, str] | None:
    """Return the cost and labels of the shortest path through ``steps``, if any. The last step must not advance."""

    def outgoing_edges(node: int) -> list:
        return steps[node // len(STATES)].leaving[node % len(STATES)]

    def incoming_edges(node: int) -> list:
        position, state = divmod(node, len(STATES))
        return steps[position].staying[state] + steps[position - 1].arriving[state]

    return find_shortest_path(
        entry,
        [(len(steps) - 1) * len(STATES) + state for state in exits],
        outgoing_edges,
        incoming_edges,
    )


def _best_state_paths(steps: Sequence[_LatticeStep]) -> list[tuple[str, int, int, int]]:
    """Return (labels, entry, exit, cost) of the shortest path for each connected pair of states, sorted by labels."""
    paths = (
        (entry, state, _find_best_path(steps, entry, [state]))
        for entry in STATES
        for state in STATES
    )
    return sorted(
        (path[1], entry, state, path[0]) for entry, state, path in paths if path
    )


class _LatticeBuilder:
    """Builds edit lattices within a task, caching edges by role initial and fault."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._inserts = [
            (state, EXPECTED_TRANSITIONS[state][1], False, costs.insert, "I")
            for state in STATES
        ]
        self._ends = {False: _LatticeStep.of([]), True: _LatticeStep.of(self._inserts)}
        self._steps: dict[tuple[str, str | None], _LatticeStep] = {}

    def lattice(self, part: _ConversationPart) -> list[_LatticeStep]:
        """Build the lattice for ``part``. Turns inserted between two parts belong to the later one."""
        step_keys = list(zip((role[:1] for role in part.roles), part.faults))
        for key in set(step_keys).difference(self._steps):
            self._steps[key] = _LatticeStep.of([*self._inserts, *self._edits(*key)])
        return [*(self._steps[key] for key in step_keys), self._ends[part.is_last]]

    def _edits(
        self, initial: str, fault: str | None
    ) -> Iterator[tuple[int, int, bool, int, str]]:
        penalty = self._costs.truncated if fault == "truncated" else 0
        for state, (expected_role, next_state) in enumerate(EXPECTED_TRANSITIONS):
            yield state, state, True, self._costs.delete, "D"
            if fault in ("blank", "duplicate"):
                continue
            if initial == expected_role[0]:
                yield state, next_state, True, penalty, "K"
            else:
                yield state, next_state, True, penalty + self._costs.rerole, "R"
            if (state, initial) == (START, "s"):
                yield state, AFTER_SYSTEM, True, penalty, "K"


class _ConversationPart:
    """Consecutive rows of a conversation, with ``context`` derived from its other parts."""

    def __init__(
        self,
        turn_numbers: list[int | None],
        roles: list[str],
        texts: list[str],
        context: dict,
    ) -> None:
        self.numbers = turn_numbers
        self.roles = roles
        self.texts = texts
        self._context = context
        self.is_last = context["part"] == context["n_parts"] - 1
        seen = {(roles[index], texts[index]) for index in context.get("seen") or ()}
        self.faults = []
        for row in zip(roles, texts):
            content = row[1].rstrip(WHITE_SPACE)
            truncation_fault = None if content.endswith(SENTENCE_ENDS) else "truncated"
            self.faults.append(
                "blank"
                if not content
                else "duplicate" if row in seen else truncation_fault
            )
            seen.add(row)

    def repair(self, builder: _LatticeBuilder) -> tuple:
        """Return the fault counts, followed by the cost, audit string and turns of the minimum-cost repair."""
        entry = self._context.get("entry", START)
        previous = self._context.get("previous")
        exits = [self._context["exit"]] if "exit" in self._context else ACCEPTING_STATES
        cost, audit = _find_best_path(builder.lattice(self), entry, exits)
        numbers = [
            number
            for number in (previous and previous["turn"], *self.numbers)
            if number is not None
        ]
        gaps = (
            min(numbers[-1] - numbers[0] + 1 - len(set(numbers)), 2**63 - 1)
            if numbers
            else 0
        )
        initials = [
            role[:1] for role in ([previous["role"]] if previous else []) + self.roles
        ]
        illegal = sum(pair not in LEGAL_PAIRS for pair in pairwise(initials))
        fault_counts = map(self.faults.count, ("blank", "duplicate", "truncated"))
        return gaps, *fault_counts, illegal, cost, audit, self._edited(entry, audit)

    def _edited(self, state: int, audit: str) -> list[tuple[int | None, str, str]]:
        rows = zip(self.numbers, self.roles, self.texts)
        edited = []
        for edit in audit:
            number, role, text = (None, "", "") if edit == "I" else next(rows)
            if edit != "D":
                role = role if edit == "K" else EXPECTED_TRANSITIONS[state][0]
                state = (
                    AFTER_SYSTEM if role[0] == "s" else EXPECTED_TRANSITIONS[state][1]
                )
                edited.append((number, role, text))
        return edited


def _read_parts(
    batch: pa.RecordBatch,
) -> Iterator[tuple[dict[str, pa.Array], list[_ConversationPart]]]:
    """Yield a batch's key columns and conversation parts in chunks of about 1 MB."""
    for chunk in batches.iter_list_chunks(batch["turns"], "text"):
        rows = batch[chunk]
        columns = batches.extract_list_fields(rows["turns"], "turn", "role", "text")
        yield {name: rows[name] for name in _PART_COLUMNS}, list(
            map(_ConversationPart, *columns, rows.drop_columns("turns").to_pylist())
        )


def _repair_partition(
    rows: Iterator[pa.RecordBatch], costs: EditCosts, fields: pa.StructType
) -> Iterator[pa.RecordBatch]:
    builder = _LatticeBuilder(costs)
    for batch in rows:
        for keys, parts in _read_parts(batch):
            results = map(list, zip(*(part.repair(builder) for part in parts)))
            yield batches.build_record_batch(
                fields, {**keys, **dict(zip(fields.names[len(keys) :], results))}
            )


def _compute_part_paths(
    rows: Iterator[pa.RecordBatch], costs: EditCosts, fields: pa.StructType
) -> Iterator[pa.RecordBatch]:
    builder = _LatticeBuilder(costs)
    for batch in rows:
        for keys, parts in _read_parts(batch):
            part_paths = [
                [(*path[1:], []) for path in _best_state_paths(builder.lattice(part))]
                for part in parts
            ]
            yield batches.build_record_batch(fields, {**keys, "passages": part_paths})


def _with_prior_context(parts: DataFrame) -> DataFrame:
    """Add ``previous`` (the prior part's last turn and role) and ``seen`` (indices of rows found in earlier parts)."""
    hashed_turns = materialize(
        parts.withColumns({"id": struct("conv_id"), "last": size("turns") - 1})
        .selectExpr("id", "part", "last", "posexplode(turns) AS (place, row)")
        .withColumn(
            "content",
            expr("unhex(sha2(concat(length(row.role), ':', row.role, row.text), 256))"),
        )
        .selectExpr(
            "id",
            "part",
            "place",
            "content",
            "if(place = last, (row.turn, row.role), NULL) AS previous",
        )
    )
    # Deduplicate by content hash within each part, then keep the hashes that first appeared in an earlier part.
    deduped = hashed_turns.groupBy("id", "part", "content").agg(
        F.min("place").alias("place")
    )
    first_parts = deduped.groupBy("id", "content").agg(F.min("part").alias("part"))
    seen = shuffle_join(
        deduped, first_parts, ["id", "part", "content"], "left_anti"
    ).selectExpr("id.conv_id", "part", "place")
    previous_turns = hashed_turns.where("previous IS NOT NULL").selectExpr(
        "id.conv_id", "part + 1 AS part", "previous"
    )
    context = (
        union_all(seen, previous_turns)
        .groupBy("conv_id", "part")
        .agg(collect_list("place").alias("seen"), F.max("previous").alias("previous"))
    )
    return _join_parts(parts, materialize(context))


def _route(part_paths: DataFrame, fan_in: int) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` state on the shortest path through its conversation.

    Parts are merged by tree reduction. Each group of ``fan_in`` parts forms a lattice with one step per part, whose
    edges are that part's paths, labelled in audit order. Merging repeats until one part remains, and the selected path
    is then propagated back down.
    """
    fields = batches.to_arrow_struct(_STATE_PATHS_SCHEMA)

    def merge_group(parts: pa.Table) -> pa.Table:
        return pa.table(batches.build_record_batch(fields, _merge_part_paths(parts)))

    merged = materialize(
        part_paths.selectExpr(
            "*",
            f"part div {fan_in} AS wider",
            f"(n_parts - 1) div {fan_in} + 1 AS n_wider",
        )
        .groupBy("conv_id", "wider", "n_wider")
        .applyInArrow(merge_group, _STATE_PATHS_SCHEMA)
    )
    accepting_paths = f"filter(passages, passage -> passage.entry = {START} AND passage.exit IN {ACCEPTING_STATES})"
    best_paths = (
        merged.where("n_parts = 1")
        .withColumn("passages", expr(accepting_paths))
        .withColumn(
            "passages",
            expr(
                "filter(passages, passage -> passage.cost = array_min(passages.cost))"
            ),
        )
    )
    if not (remaining := merged.where("n_parts > 1")).isEmpty():
        routed = _join_parts(remaining, _route(remaining, fan_in))
        selected_paths = expr(
            "filter(passages, passage -> passage.entry = entry AND passage.exit = exit)"
        )
        best_paths = best_paths.union(
            routed.withColumn("passages", selected_paths).select(best_paths.columns)
        )
    return (
        best_paths.selectExpr("conv_id", "part", "passages[0].via AS via")
        .selectExpr("*", "posexplode(slice(via, 2, size(via))) AS (step, exit)")
        .selectExpr(
            "conv_id", f"part * {fan_in} + step AS part", "via[step] AS entry", "exit"
        )
    )


def _merge_part_paths(parts: pa.Table) -> dict[str, list]:
    part_paths = parts.sort_by("part")["passages"].to_pylist()
    edges = (
        [
            (path["entry"], path["exit"], True, path["cost"], chr(i))
            for i, path in enumerate(paths)
        ]
        for paths in part_paths
    )
    merged_paths = [
        (
            entry,
            state,
            cost,
            [
                entry,
                *(
                    paths[ord(label)]["exit"]
                    for paths, label in zip(part_paths, labels)
                ),
            ],
        )
        for labels, entry, state, cost in _best_state_paths(
            [*map(_LatticeStep.of, edges), _LatticeStep.of([])]
        )
    ]
    keys = (
        parts[name].slice(0, 1).to_pylist() for name in ("conv_id", "wider", "n_wider")
    )
    return {**dict(zip(_PART_COLUMNS, keys)), "passages": [merged_paths]}


def _join_parts(parts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left-join ``metadata`` (at most one row per part) to ``parts`` on a null-safe join key."""
    key = struct("conv_id", "part").alias("key")
    return shuffle_join(
        parts.select("*", key),
        metadata.select("*", key).drop(*_PART_COLUMNS),
        ["key"],
        "left",
    ).drop("key")
