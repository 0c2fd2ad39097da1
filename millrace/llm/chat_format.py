"""Format conversations for training with any chat template, and locate each turn in the rendered output.

The template is treated as a black-box function from turns to a string. It is called on successively longer prefixes
of the conversation, and the output added at each step is the new turn's span. If an output doesn't start with the
previous one, the template has *rewritten history*, for example by stripping the reasoning from earlier answers.

A turn's text is located by rendering it with two different placeholders: the common prefix and suffix of the two
outputs delimit the text. No substring search is used, so text that resembles a marker or another turn is safe.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm import batches
from millrace.llm.chat_templates import Template, Turn, chatml
from millrace.llm.conversations import MAX_TURNS, split_conversations

_PLACEHOLDERS = ("a", "b")
_SCHEMA = (
    "conv_id long, part long, n_parts long, formatted string, "
    "spans array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>, "
    "loss_mask array<struct<start: int, end: int>>, rewriting_turns array<int>"
)


class Span(NamedTuple):
    """Offsets of a turn and its text in the rendered output, in code points (zero-based, end-exclusive)."""

    role: str
    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


class Rendering(NamedTuple):
    """A template's output, one span per turn, and the zero-based indices of turns that changed earlier output."""

    formatted: str
    spans: list[Span]
    rewriting_turns: list[int]


def format_chats(
    turns: DataFrame,
    template: Template = chatml,
    trained_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training samples.

    Returns ``conv_id``, ``part``, ``n_parts``, the fields of :class:`Rendering`, and ``loss_mask``, which holds the
    ordered text spans of ``trained_roles``. Each conversation is one sample. Conversations longer than ``max_turns``
    are split into consecutive parts, each formatted as a separate sample, to bound the cost of rendering prefixes.

    Turns are sorted by ``turn``, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, and rows with a null id form one conversation. Texts are never truncated, and duplicate rows are kept as
    separate turns. Other columns are ignored, so their names can't collide. Empty input produces empty output.
    """
    render = partial(
        _format_partition,
        template=template,
        trained=frozenset(trained_roles),
        fields=batches.to_arrow_struct(_SCHEMA),
    )
    return split_conversations(turns, max_turns).mapInArrow(render, _SCHEMA)


def locate_turns(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Locate each turn by rendering successively longer prefixes. Any template preamble belongs to the first turn.

    A rewritten turn has no ``start`` or ``end``, and its text is located in the full output instead.
    A text has no span if the template drops it or wraps it differently from the placeholders.
    """
    full_output = template(turns)
    prev_output = ""
    spans = []
    rewriting_turns = []
    for index, (role, _) in enumerate(turns):
        prefix = turns[: index + 1]
        output = full_output if len(prefix) == len(turns) else template(prefix)
        is_append_only = output.startswith(prev_output)
        if not is_append_only:
            rewriting_turns.append(index)
        if is_append_only and full_output.startswith(output):
            spans.append(
                Span(
                    role,
                    len(prev_output),
                    len(output),
                    *_find_text_span(template, prefix, index, output),
                )
            )
        else:
            spans.append(
                Span(
                    role,
                    None,
                    None,
                    *_find_text_span(template, turns, index, full_output),
                )
            )
        prev_output = output
    return Rendering(full_output, spans, rewriting_turns)


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int | None, int | None]:
    first, second = (
        template([*turns[:index], (turns[index][0], text), *turns[index + 1 :]])
        for text in _PLACEHOLDERS
    )
    suffix_len = _common_suffix_length(first, second)
    prefix_len = len(first) - suffix_len - len(_PLACEHOLDERS[0])
    suffix_matches = (
        prefix_len >= 0
        and prefix_len + suffix_len <= len(output)
        and output.endswith(first[len(first) - suffix_len :])
    )
    if (
        suffix_matches
        and second.startswith(prefix := first[:prefix_len])
        and output.startswith(prefix)
    ):
        return prefix_len, len(output) - suffix_len
    return None, None


def _common_suffix_length(first: str, second: str) -> int:
    """Return the length of the longest common suffix, using exponential search."""
    matched_len, step = 0, 1
    while step:
        candidate_len = matched_len + step
        if candidate_len <= len(first) and second.endswith(
            first[len(first) - candidate_len :]
        ):
            matched_len, step = candidate_len, 2 * step
        else:
            step //= 2
    return matched_len


def _format_partition(
    parts: Iterator[pa.RecordBatch],
    template: Template,
    trained: frozenset[str],
    fields: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        for chunk in batches.iter_list_chunks(batch["turns"], "text"):
            roles, texts = batches.extract_list_fields(
                batch["turns"][chunk], "role", "text"
            )
            renderings = (
                locate_turns(template, list(zip(*part))) for part in zip(roles, texts)
            )
            columns = dict(zip(Rendering._fields, map(list, zip(*renderings))))
            columns["loss_mask"] = [
                [
                    (span.text_start, span.text_end)
                    for span in spans
                    if span.role in trained and span.text_end is not None
                ]
                for spans in columns["spans"]
            ]
            keys = {name: batch[name][chunk] for name in ("conv_id", "part", "n_parts")}
            yield batches.build_record_batch(fields, {**keys, **columns})
