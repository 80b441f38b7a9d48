"""Byte-level BPE encoding and decoding from a ranks file, with tiktoken-compatible token ids.

A regex pre-tokenizes each text into pieces. The distinct pieces in a block of texts are bucketed by length into
padded matrices of ids. Each iteration merges the leftmost lowest-ranked pair in every row and shifts the remaining
ids left. Pair ranks come from a vectorized hash table lookup across all rows.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from fraglens.llm.arrays import GOLDEN_RATIO, RaggedArray, lengths_to_offsets
from fraglens.llm.texts import blocks, map_batches, map_texts, decode_texts

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_SIZE = 1 << 21
# Matrix merging is quadratic in row length. The rare longer pieces fall back to an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 1024

# Sentinel used both to pad rows of ids and as the rank of a pair that can't be merged.
_NO_RANK = np.iinfo(np.int32).max


class PairRankTable:
    """An open-addressing hash table that maps a token pair to the rank of its merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        self._bits = (3 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._keys_and_slots(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._ranks[slots[is_inserted]] = ranks[is_inserted]
            keys = keys[~is_inserted]
            ranks = ranks[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._keys_and_slots(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            probed_keys = self._keys[slots[pending]]
            pending = pending[(probed_keys != keys[pending]) & (probed_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _keys_and_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) | right
        return keys, ((keys.view(np.uint64) * GOLDEN_RATIO) >> (64 - self._bits)).view(
            np.int64
        )


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks, self.pattern = ranks, pattern
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        merges = [
            (ranks[token[:split_index]], ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        self.pairs = PairRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def load(cls, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one Base64-encoded token and its rank per line. Only the driver needs the file."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(ranks_file).read_bytes().splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `token_ids` by encoding `text` without truncation. Null or empty text yields an empty array.

    Rows are encoded independently, so duplicates get the same ids and empty input produces empty output.
    Other columns pass through unchanged.
    """
    return documents.withColumn("token_ids", encode("text", vocabulary))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text of any length as token ids.

    Null or empty text yields an empty array. Special token strings are treated as ordinary text.
    """
    return map_texts(text, partial(_encode_texts, vocabulary), "array<int>", BLOCK_SIZE)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
    tokens = vocabulary.tokens

    def decode_batch(batch: pa.ListArray) -> Iterator[pa.Array]:
        return (
            _decode_lists(tokens, batch[rows])
            for rows in blocks(batch.offsets.to_numpy().astype(np.int64))
        )

    return map_batches(ids, decode_batch, "binary")


def _decode_lists(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = pa.array(
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )


def _encode_texts(vocabulary: Vocabulary, texts: RaggedArray) -> pa.Array:
    pattern = regex.compile(vocabulary.pattern)
    pretokenize = (
        (lambda text: [match[0] for match in pattern.finditer(text)])
        if pattern.groups
        else pattern.findall
    )
    pieces = list(map(pretokenize, decode_texts(texts)))
    dict_encoded = (
        pa.array(list(chain.from_iterable(pieces)), pa.string())
        .cast(pa.binary())
        .dictionary_encode()
    )
    ids = _encode_pieces(vocabulary, dict_encoded.dictionary)
    return (
        ids.take(dict_encoded.indices.to_numpy())
        .joined(lengths_to_offsets(list(map(len, pieces))))
        .to_lists()
    )


def _encode_pieces(vocabulary: Vocabulary, pieces: pa.Array) -> RaggedArray:
    """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
    data = RaggedArray.from_binary(pieces)
    vocab_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    row_indices = [np.flatnonzero(vocab_ids >= 0)]
    ids = RaggedArray(vocab_ids[row_indices[0]], np.arange(len(row_indices[0]) + 1))

    # Make each row wider than its piece so that it always ends in padding.
    widths = np.where(
        vocab_ids >= 0, 0, 1 << np.ceil(np.log2(data.lengths + 1)).astype(np.int64)
    )
    for width in np.unique(widths[widths > 0]):
        row_indices.append(np.flatnonzero(widths == width))
        bucket = data.take(row_indices[-1])
        if width <= MAX_MATRIX_WIDTH:
            matrix = np.full((len(bucket), width), _NO_RANK, np.int32)
            matrix[np.arange(width) < bucket.lengths[:, None]] = vocabulary.byte_ids[
                bucket.values
            ]
            ids = ids.followed_by(_merge_matrix(vocabulary.pairs, matrix))
        else:
            merged_ids = [
                _merge_long_piece(vocabulary.ranks, bucket[row].tobytes())
                for row in range(len(bucket))
            ]
            ids = ids.followed_by(
                RaggedArray.from_lists(pa.array(merged_ids, pa.list_(pa.int32())))
            )
    return ids.take(np.argsort(np.concatenate(row_indices)))


def _merge_matrix(pair_table: PairRankTable, ids: np.ndarray) -> RaggedArray:
    """Apply BPE merges to each row until no mergeable pairs remain.

    `ranks[row, i]` is the rank of the pair at `i` and `i + 1`. Finished rows are removed from the working set.
    """
    result, ranks, rows = (
        np.full_like(ids, _NO_RANK),
        np.full_like(ids, _NO_RANK),
        np.arange(len(ids)),
    )
    ranks[:, :-1] = pair_table.ranks(ids[:, :-1], ids[:, 1:])
    while len(rows):
        pos = ranks.argmin(axis=1)
        merged_ids = ranks[np.arange(len(rows)), pos]
        active = merged_ids != _NO_RANK
        result[rows[~active], : ids.shape[1]] = ids[~active]
        rows, ids, ranks, pos, merged_ids = (
            rows[active],
            ids[active],
            ranks[active],
            pos[active],
            merged_ids[active],
        )

        shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
        ids, ranks = (
            np.where(shift_mask, matrix[:, 1:], matrix[:, :-1])
            for matrix in (ids, ranks)
        )
        active_indices = np.arange(len(rows))
        ids[active_indices, pos] = merged_ids
        ranks[active_indices, pos] = pair_table.ranks(
            merged_ids, ids[active_indices, pos + 1]
        )
        # At the start of a row, `pos - 1` wraps around to the trailing padding, which never merges.
        ranks[active_indices, pos - 1] = pair_table.ranks(
            ids[active_indices, pos - 1], merged_ids
        )
    is_token = result != _NO_RANK
    return RaggedArray(result[is_token], lengths_to_offsets(is_token.sum(axis=1)))


def _merge_long_piece(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    """Apply BPE merges using a min-heap of candidate pairs, skipping stale entries.

    Tokens are represented as spans of the piece, linked by their start and end offsets.
    """
    end_of = {start: start + 1 for start in range(len(piece))}
    start_of = {end: start for start, end in end_of.items()}
    candidates = []

    def push_candidate(middle: int) -> None:
        if (
            middle in start_of
            and middle in end_of
            and (pair := piece[start_of[middle] : end_of[middle]]) in ranks
        ):
            heapq.heappush(
                candidates, (ranks[pair], start_of[middle], middle, end_of[middle])
            )

    for middle in range(1, len(piece)):
        push_candidate(middle)
    while candidates:
        _, start, middle, end = heapq.heappop(candidates)
        if start_of.get(middle) == start and end_of.get(middle) == end:
            del start_of[middle], end_of[middle]
            start_of[end], end_of[start] = start, end
            push_candidate(start)
            push_candidate(end)
    return [ranks[piece[start:end]] for start, end in sorted(end_of.items())]
