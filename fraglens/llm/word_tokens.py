"""Tokenization with a per-word cache, for `tokenizers` files that encode each word independently."""

from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from fraglens.llm.arrays import (
    RaggedArray,
    Spans,
    is_ascii_space,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    hash_spans,
)
from fraglens.llm.texts import is_any_of, map_texts, decode_texts

ID_TYPE = np.dtype("<u4")
# A worker clears its word cache once it exceeds this many entries. Each takes about 40 bytes.
MAX_KNOWN_WORDS = 1_500_000
BLOCK_SIZE = 1 << 21
WORDS_PER_CALL = 128

# Delimiter used to batch multiple words into one tokenizer call.
_SEPARATOR = "~"
# A supported tokenizer must produce the same ids whether this text is encoded whole or word by word.
_PROBE_TEXT = "It's a Test, isn't it?\n\n  Ünïcode:\t3.14 e.g., (x)y!  "


def token_ids(spark: SparkSession, text: Column | str, tokenizer_file: str) -> Column:
    """Encode text as little-endian uint32 token ids, without adding special tokens. Null text yields no tokens.

    The tokenizer file is read on the driver and broadcast to the executors. Tokenizers whose ids depend on the
    whitespace around words are rejected with a `ValueError`.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = WordEncoder(tokenizer_json)
    per_word_ids = encoder.encode(
        RaggedArray.from_binary(pa.array([_PROBE_TEXT]))
    ).values.tolist()
    if (
        per_word_ids
        != encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(f"{tokenizer_file} does not encode each word on its own")
    return map_texts(
        text,
        partial(_encode, spark.sparkContext.broadcast({"json": tokenizer_json})),
        "binary",
        BLOCK_SIZE,
    )


def _encode(shared: Broadcast, texts: RaggedArray) -> pa.Array:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = WordEncoder(shared.value["json"])
    return shared.value["encoder"].encode(texts).to_binary()


def _split_words(texts: RaggedArray) -> Spans:
    """Split on ASCII whitespace, and between an ASCII letter and the sentence punctuation that follows it."""
    data = texts.values
    before_punct_idx = np.flatnonzero(is_any_of(data[1:], ".,;:!?"))
    lowercased = data[before_punct_idx] | 0x20
    return find_runs(
        ~is_ascii_space(data),
        texts.offsets,
        cuts=before_punct_idx[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1,
    )


class WordEncoder:
    """A tokenizer with a bounded cache of token ids, keyed by 64-bit word hash."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._separator_ids = self._ids_of([_SEPARATOR])[0]
        self._forget()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        words = _split_words(texts)
        word_idx, hashes = pd.factorize(
            hash_spans(texts.values, words.starts, words.ends), sort=True
        )
        if len(self._hashes) > MAX_KNOWN_WORDS:
            self._forget()

        positions = np.searchsorted(self._hashes, hashes)
        cache_rows = self._rows[positions]
        misses = np.flatnonzero(self._hashes[positions] != hashes)
        cache_rows[misses] = len(self._ids) + np.arange(len(misses))
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[word_idx] = np.arange(len(word_idx))
        starts = words.starts[occurrence_idx[misses]]
        lengths = (words.ends - words.starts)[occurrence_idx[misses]]
        new_ids = self._encode_words(
            decode_texts(
                RaggedArray(
                    texts.values[concat_ranges(starts, lengths)],
                    lengths_to_offsets(lengths),
                )
            )
        )

        self._ids = self._ids.followed_by(new_ids)
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], cache_rows[misses])
        return self._ids.take(cache_rows).take(word_idx).joined(words.offsets)

    def _forget(self) -> None:
        # Reset the cache. `_hashes` is sorted and ends in a max-value sentinel; `_rows` maps each hash to its row in `_ids`.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._ids = RaggedArray(np.empty(0, ID_TYPE), np.zeros(2, np.int64))

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Encode words in batches, falling back to per-word calls (twice the cost) if the separator is ambiguous."""
        ids = [np.empty(0, ID_TYPE)]
        lengths = [np.empty(0, np.int64)]
        for batch in batched(words, WORDS_PER_CALL):
            batch_ids = np.array(
                self._ids_of([f" {_SEPARATOR} ".join(batch)])[0], ID_TYPE
            )
            separator_idx = (
                np.flatnonzero(batch_ids == self._separator_ids[0])
                if len(self._separator_ids) == 1
                else []
            )
            if len(separator_idx) == len(batch) - 1 > 0:
                ids.append(np.delete(batch_ids, separator_idx))
                lengths.append(
                    np.diff(separator_idx, prepend=-1, append=len(batch_ids)) - 1
                )
            else:
                per_word_ids = self._ids_of(list(batch))
                ids.append(np.fromiter(chain.from_iterable(per_word_ids), ID_TYPE))
                lengths.append(np.fromiter(map(len, per_word_ids), np.int64))
        return RaggedArray(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )
