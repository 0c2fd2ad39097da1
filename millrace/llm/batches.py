"""Vectorised splitting of Arrow text batches into words and lines, without creating a Python object per token."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.llm.frames import text_or_empty

# Maximum bytes of text that a task processes at a time, unless a single text is larger.
CHUNK_BYTES = 1024 * 1024

_NON_ALNUM_TO_SPACE_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_LOWERCASE_LETTERS_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class TokenBatch:
    """The flattened tokens (words or lines) of ``n_texts`` texts, in order; ``owner`` is each token's text index."""

    values: pa.Array
    owner: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, lists: pa.ListArray) -> TokenBatch:
        """Build a batch by flattening one token list per text."""
        return cls(
            lists.flatten(), pc.list_parent_indices(lists).to_numpy(), len(lists)
        )

    def where(self, mask: np.ndarray) -> TokenBatch:
        """Filter the tokens with a boolean mask."""
        return (
            self
            if mask.all()
            else TokenBatch(self.values.filter(mask), self.owner[mask], self.n_texts)
        )

    def total(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's token count, or the sum of its token weights if given."""
        return np.bincount(self.owner, weights, self.n_texts)

    def lists(self) -> pa.ListArray:
        """Group the tokens into one list per text."""
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(self.total())).astype(np.int32), self.values
        )

    def codes_per_text(self) -> np.ndarray:
        """Encode (text index, token) pairs as zero-based integer codes, in order of first appearance."""
        return factorize(self.owner * len(self.values) + factorize(self.values))


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean Arrow array without nulls to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    return to_numpy(pc.dictionary_encode(values).indices).astype(np.int64)


def vocabulary_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in ``vocabulary``, or ``len(vocabulary)`` for out-of-vocabulary values."""
    indices = pc.index_in(values, value_set=vocabulary.cast(values.type))
    return to_numpy(indices.fill_null(len(vocabulary))).astype(np.int64)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, followed by the final end offset."""
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large_type else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    return _slice_by_size(
        np.cumsum(to_numpy(pc.binary_length(texts)), dtype=np.int64), max_bytes
    )


def iter_list_chunks(
    lists: pa.ListArray, field: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Like :func:`iter_chunks`, but for lists of structs, sized by the byte length of ``field``."""
    items = TokenBatch.of(lists)
    return _slice_by_size(
        np.cumsum(
            items.total(to_numpy(pc.binary_length(items.values.field(field))) + 1)
        ),
        max_bytes,
    )


def extract_list_fields(lists: pa.ListArray, *names: str) -> list[list[list]]:
    """Extract each named field from lists of structs, as one Python list of values per input list."""
    items = lists.flatten()
    offsets = (to_numpy(lists.offsets) - lists.offsets[0].as_py()).tolist()
    fields = (items.field(name) for name in names)
    columns = (
        field.to_pylist() if field.null_count else to_numpy(field).tolist()
        for field in fields
    )
    return [
        [values[start:stop] for start, stop in pairwise(offsets)] for values in columns
    ]


def words(texts: pa.Array) -> TokenBatch:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = TokenBatch.of(pc.ascii_split_whitespace(texts))
    return tokens.where(to_numpy(pc.binary_length(tokens.values)) > 0)


def tokenize_alphanumeric(texts: pa.Array) -> TokenBatch:
    """Split texts into lowercase alphanumeric tokens, so that case, whitespace and punctuation are ignored."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return words(_translate_bytes(normalized, _NON_ALNUM_TO_SPACE_TABLE))


def tokenize_letters(texts: pa.Array) -> TokenBatch:
    """Split texts into tokens made of lowercased ASCII letters and any non-ASCII characters."""
    return words(_translate_bytes(texts, _LOWERCASE_LETTERS_TABLE))


def split_lines(texts: pa.Array) -> TokenBatch:
    """Split texts on line feeds, keeping empty lines."""
    return TokenBatch.of(pc.split_pattern(texts, "\n"))


def count_characters(texts: pa.Array, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text."""
    data, offsets = raw_bytes(texts)
    flags = data.tobytes().translate(
        bytes(chr(byte) in characters for byte in range(256))
    )
    return np.diff(np.searchsorted(np.flatnonzero(np.frombuffer(flags, bool)), offsets))


def matches(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return whether each text contains a match for a regular expression. Matching takes linear time."""
    return to_numpy(pc.match_substring_regex(texts, pattern))


def to_arrow_struct(schema: str) -> pa.StructType:
    """Convert a Spark DDL schema string to an Arrow struct type."""
    return to_arrow_type(DataType.fromDDL(schema))


def build_record_batch(
    fields: pa.StructType, columns: Mapping[str, Any]
) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, ordered and cast to match ``fields``."""

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            pa.array(values, data_type)
            if isinstance(values, list)
            else pa.array(values).cast(data_type)
        )

    return pa.record_batch(
        {
            field.name: to_arrow_array(columns[field.name], field.type)
            for field in fields
        }
    )


def apply_text_udf(
    chunk_fn: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``chunk_fn`` to chunks of the ``text`` column and return a struct column. Nulls are treated as empty."""
    fields = to_arrow_struct(schema)

    @arrow_udf(schema)
    def measure_texts(texts: pa.Array) -> pa.Array:
        results = [
            build_record_batch(fields, chunk_fn(texts[chunk])).to_struct_array()
            for chunk in iter_chunks(texts, max_bytes)
        ]
        return pa.concat_arrays(results) if results else pa.array([], fields)

    return measure_texts(make_valid_utf8(text_or_empty()))


def _translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    data, offsets = raw_bytes(texts)
    translated = pa.py_buffer(data.tobytes().translate(table))
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), translated
    )


def _slice_by_size(end_offsets: np.ndarray, max_bytes: int) -> Iterator[slice]:
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop
