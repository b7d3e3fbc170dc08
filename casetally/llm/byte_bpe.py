"""Byte-level BPE: encoding, decoding, and incremental re-encoding after appends and edits.

All operations work row by row, without a shuffle. Duplicate rows are encoded identically, empty
input gives empty output, and new columns replace existing columns of the same name.
"""

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from casetally.llm.frames import Columns, with_arrow_columns, to_list_array
from casetally.llm.prefix_encoder import PrefixEncoder, recover_merge_pairs

# The GPT-2 pre-tokenization pattern: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line has a base64 token and its rank (also its id)."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """BPE tokenizer that broadcasts its vocabulary once. Special tokens are treated as plain text.

    Like the standard patterns, the split ``pattern`` must match every character, and must start a
    new pre-token at any space that follows a non-whitespace character.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        self._vocabulary = spark.sparkContext.broadcast(
            (dict(ranks), recover_merge_pairs(ranks), pattern)
        )

    def encode(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``token_ids`` for whole texts of any length. Null text is treated as empty."""

        def encode_batch(texts: pa.Array) -> Columns:
            words, text_offsets = _split_before_spaces(texts)
            dict_encoded = words.dictionary_encode()
            distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            packed_ids = list(map(self._encoder.encode, distinct_words))
            ids = np.frombuffer(b"".join(packed_ids), np.int32)
            lengths = np.fromiter(map(len, packed_ids), int) // ids.itemsize
            ids_per_word = to_list_array(ids, lengths).take(dict_encoded.indices)
            return [
                to_list_array(
                    ids_per_word.flatten(),
                    np.diff(ids_per_word.offsets.to_numpy()[text_offsets]),
                )
            ]

        return with_arrow_columns(docs, [text], encode_batch, "token_ids array<int>")

    def decode(self, docs: DataFrame, *, ids: str = "token_ids") -> DataFrame:
        """Add ``decoded``: the token bytes, or null for a null array or any null or unknown id.

        The result is binary because a slice of an encoding can end inside a multi-byte character.
        """

        def decode_batch(id_lists: pa.ListArray) -> Columns:
            unknown_id = len(self._tokens) - 1
            flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            tokens = self._tokens.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            decoded = pc.binary_join(to_list_array(tokens, lengths), b"")
            return [pc.if_else(id_lists.is_valid(), decoded, None)]

        return with_arrow_columns(docs, [ids], decode_batch, "decoded binary")

    def with_prefix_tables(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``last_tokens``, a prefix table with one id per byte, to be stored for :meth:`edit`.

        Null text is treated as empty.
        """

        def build_prefix_tables(texts: pa.Array) -> Columns:
            return [[self._encoder.table(value or "") for value in texts.to_pylist()]]

        return with_arrow_columns(
            docs, [text], build_prefix_tables, "last_tokens array<int>"
        )

    def edit(
        self,
        docs: DataFrame,
        *,
        text: str = "text",
        start: str = "start",
        end: str = "end",
        replacement: str = "replacement",
    ) -> DataFrame:
        """Replace the code points in ``[start, end)`` in texts that have ``last_tokens``.

        Updates the text and ``last_tokens``. Adds ``token_ids``, identical to a full encoding of
        the new text, and ``recomputed``, the number of bytes whose table entry was recomputed.

        A null ``start`` appends, a null ``end`` inserts and a null ``replacement`` deletes.
        Out-of-range offsets are clamped to the text. The prefix table is rebuilt if it is null or
        does not match the text's length in bytes.
        """

        def edit_row(old_text, table, start_offset, end_offset, inserted_text) -> tuple:
            old_text = old_text or ""
            start_offset = (
                len(old_text)
                if start_offset is None
                else min(max(start_offset, 0), len(old_text))
            )
            if table is None or len(table) != len(old_text.encode()):
                table = self._encoder.table(old_text)
            result = self._encoder.edit(
                old_text,
                table,
                start_offset,
                max(end_offset or 0, start_offset),
                inserted_text or "",
            )
            return *result, self._encoder.read_table(*result[:2])

        def edit_batch(*columns: pa.Array) -> Columns:
            return list(
                zip(*map(edit_row, *(values.to_pylist() for values in columns)))
            )

        schema = f"`{text}` string, last_tokens array<int>, recomputed long, token_ids array<int>"
        return with_arrow_columns(
            docs, [text, "last_tokens", start, end, replacement], edit_batch, schema
        )

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        """The prefix encoder, built lazily in each task."""
        return PrefixEncoder(*self._vocabulary.value)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null as the sentinel for unknown ids."""
        tokens_by_id = {
            rank: token for token, rank in self._vocabulary.value[0].items()
        }
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries; return the parts and per-text part offsets.

    Most parts are recurring words, which are encoded once per batch. Splits occur only after
    visible ASCII characters and two-byte characters from U+00C0 up, none of which is whitespace.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    byte_offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    utf8_bytes = np.frombuffer(texts.buffers()[2], np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ]
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[1:] = (utf8_bytes > 0x20) & (utf8_bytes < 0x7F)
    is_boundary[2:] |= (utf8_bytes[:-1] >= 0xC3) & (utf8_bytes[:-1] <= 0xDF)
    is_boundary[:-1] &= utf8_bytes == 0x20
    is_boundary[byte_offsets - byte_offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *map(pa.py_buffer, (boundaries, utf8_bytes))
    )
    return parts, np.searchsorted(boundaries, byte_offsets - byte_offsets[0])
