import hashlib
import random

import pytest
import tiktoken

from fraglens.llm import queries
from fraglens.llm.byte_bpe import Vocabulary, decode, encode_documents
from fraglens.workspace import create_literal_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(queries.get_tokenizer_path(queries.BYTE_RANKS))


def create_tiktoken_encoder(vocabulary: Vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def assert_matches_tiktoken(
    spark, vocabulary: Vocabulary, texts: list[str | None]
) -> None:
    encoded = encode_documents(documents(spark, enumerate(texts)), vocabulary)
    encoder = create_tiktoken_encoder(vocabulary)
    expected = [
        (i, encoder.encode_ordinary(text or ""), (text or "").encode())
        for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            encoded.select("doc_id", "token_ids", decode("token_ids", vocabulary))
        )
        == expected
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    alphabet = [
        *"aeb 1'\n\t\r.!\0\x1c\x85  é́ß漢٣😀",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
        " the",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(400)]
    runs = ["a" * size for size in (1, 2, 3, 7, 8, 1023, 1024, 20_001)] + [
        "".join(rng.choices("acgt", k=30_000))
    ]
    assert_matches_tiktoken(
        spark,
        vocabulary,
        [None, "", " ", "same", "same", *texts, *runs, random_text(rng, 50_000)],
    )


def test_arbitrary_merge_ranks_match_tiktoken(spark):
    rng = random.Random(1)
    tokens = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60))
    )
    ranks = SINGLE_BYTE_RANKS | {token: 300 + 2 * i for i, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab", k=size)) for size in [*range(1, 200), 1500, 3000]
    ]
    assert_matches_tiktoken(spark, Vocabulary(ranks, r"(a|b)+"), texts)


def test_lists_with_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [-1], [256], [300], [301]]
    df = create_literal_df(spark, enumerate(id_lists), "no int, ids array<bigint>")
    decoded = collect_sorted_rows(
        df.select("no", decode("ids", Vocabulary(SINGLE_BYTE_RANKS | {b"ab": 300})))
    )
    assert [text for _, text in decoded] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
        b"ab",
        None,
    ]


def test_encoding_preserves_extra_columns_and_handles_empty_input(spark, vocabulary):
    df = with_conflicting_columns(documents(spark, [(None, "x")]))
    assert_conflicting_columns_preserved(encode_documents(df, vocabulary))
    assert collect_sorted_rows(encode_documents(documents(spark, []), vocabulary)) == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_sample_corpus_digests_match_tiktoken(spark, tables, vocabulary):
    encoder = create_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read(spark, tables, "documents"), "doc_id", "text"
    ):
        ids = encoder.encode_ordinary(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, tables), expected)
