import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraglens.llm import queries, word_tokens
from fraglens.llm.arrays import RaggedArray
from fraglens.llm.packing import pack_documents, write_buckets
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows

EDGE_CASE_STRINGS = [
    *"aZ s1'.,!~\n\t\x0b\x1c\x85 ́İΣ漢😀",
    "'s",
    "'LL",
    "e.g.",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> word_tokens.WordEncoder:
    return word_tokens.WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, library_ids, texts):
    assert encoder.encode(
        RaggedArray.from_binary(pa.array(texts))
    ).to_lists().to_pylist() == list(map(library_ids, texts))


def test_word_cache_eviction_preserves_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(word_tokens, "MAX_KNOWN_WORDS", 300)
    for seed in range(6):
        text = random_text(random.Random(seed), 30)
        assert encoder.encode(
            RaggedArray.from_binary(pa.array([text]))
        ).values.tolist() == library_ids(text)


def test_splits_documents_into_power_of_two_chunks(
    spark, tokenizer_file, library_ids, output
):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        "a " * 127,
        *(random_text(rng, n) for n in (3000, *range(1, 20))),
    ]
    write_buckets(
        pack_documents(
            with_conflicting_columns(documents(spark, enumerate(texts))),
            tokenizer_file,
            64,
        ),
        output,
    )
    sequences = sorted(
        spark.read.parquet(output).collect(), key=lambda row: row.sequence_id
    )

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert [row.length for row in sequences] == sorted(
        2**row.bucket for row in sequences
    )
    assert {row.offset for row in sequences} == {0}
    chunks_by_doc = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row.start):
        chunks_by_doc[row.doc_id].append(row)
    for doc_id, text in enumerate(texts):
        token_ids, chunks = [*library_ids(text), 1], chunks_by_doc[doc_id]
        lengths = [64] * (len(token_ids) // 64) + [
            power for power in (32, 16, 8, 4, 2, 1) if len(token_ids) & power
        ]
        assert [(row.length, row.doc_tokens) for row in chunks] == [
            (length, len(token_ids)) for length in lengths
        ]
        assert [row.start for row in chunks] == np.cumsum([0, *lengths[:-1]]).tolist()
        assert (
            np.frombuffer(b"".join(row.token_ids for row in chunks), "<u4").tolist()
            == token_ids
        )


def test_duplicate_rows_and_null_ids_are_packed_as_separate_documents(
    spark, tokenizer_file
):
    packed_df = pack_documents(
        documents(spark, [(1, "a"), (1, "a"), (None, "a")]), tokenizer_file
    )
    assert collect_sorted_rows(packed_df, "sequence_id", "length") == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
    assert (
        collect_sorted_rows(pack_documents(documents(spark, []), tokenizer_file)) == []
    )


def test_rejects_invalid_length_and_unsupported_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), tokenizer_file, 1000)
    with pytest.raises(ValueError, match="each word on its own"):
        pack_documents(
            documents(spark, []), queries.get_tokenizer_path("byte_bpe_50k.json")
        )


def test_sample_corpus_checksums_match_reference_tokenizer(
    spark, data_root, library_ids
):
    tables = str(data_root / "sf0.001")
    texts = collect_sorted_rows(
        queries.read(spark, tables, "documents"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array([*library_ids(text), 1], "<u4") for doc_id, text in texts
    }
    chunks = collect_sorted_rows(
        queries.packed_pieces(spark, tables), "doc_id", "start", "length", "ids_crc32"
    )
    assert sum(length for _, _, length, _ in chunks) == sum(
        map(len, token_ids.values())
    )
    assert all(
        zlib.crc32(token_ids[doc_id][start : start + length]) == crc
        for doc_id, start, length, crc in chunks
    )
