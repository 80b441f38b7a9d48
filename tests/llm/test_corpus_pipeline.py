import random

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from fraglens.llm import queries
from fraglens.workspace import create_literal_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_sorted_rows

N_REGULAR_DOCS = 200
TOXIC, JUNK, COPY, NEAR_COPY, WITH_FOOTER = range(1000, 1005)
FOOTER = "Read more of these at the usual place."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write input tables with one test case per stage. Return their folder and the expected output texts."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("corpus")

    def make_toxic_text() -> str:
        # "zorch" is a made-up word that stands in for a toxic term.
        return f"{random_text(rng, 6)} {' '.join([*random_words(rng, 3), 'zorch', *random_words(rng, 3)]).capitalize()}."

    def make_junk_text() -> str:
        return " ".join(f"{word.upper()}$$$" for word in random_words(rng, 60))

    clean_texts = {
        doc_id: random_text(rng, rng.randint(5, 30)) for doc_id in range(N_REGULAR_DOCS)
    }
    clean_texts[1], clean_texts[2] = (
        random_text(rng, 25).replace("\n", " "),
        f"{clean_texts[2]}\n{FOOTER}",
    )
    texts = (
        clean_texts
        | {doc_id: make_toxic_text() for doc_id in range(300, 330)}
        | {doc_id: make_junk_text() for doc_id in range(400, 430)}
    )
    labels = [(doc_id, int(doc_id < 400), int(300 <= doc_id < 400)) for doc_id in texts]
    clean_texts[WITH_FOOTER] = random_text(rng, 12)
    texts |= {
        TOXIC: make_toxic_text(),
        JUNK: make_junk_text(),
        COPY: clean_texts[0],
        NEAR_COPY: f"{clean_texts[1]} Ba de fi.",
    }
    texts[WITH_FOOTER] = f"{clean_texts[WITH_FOOTER]}\n{FOOTER[:-1]}!"

    metadata_cols = {
        "lang": lit("xx"),
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    documents(spark, texts.items()).withColumns(metadata_cols).write.parquet(
        str(folder / "documents.parquet")
    )
    create_literal_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(str(folder / "labels.parquet"))
    return str(folder), clean_texts


def test_packed_tokens_match_clean_texts(spark, corpus):
    tables, clean_texts = corpus
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    packed = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, tables), "doc_id", "start", "token_ids"
    ):
        packed.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False)
        for doc_id, text in clean_texts.items()
    }
    assert packed == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in encoded.items()
    }


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("toxicity", [None, 1, 2, 3, 3, 4]),
        ("quality", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("near_dedup", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_preserves_schema_on_edge_case_rows(spark, corpus, name, expected_ids):
    tables, clean_texts = corpus
    df = documents(
        spark,
        [
            (None, clean_texts[5]),
            (1, None),
            (2, ""),
            (3, clean_texts[6]),
            (3, clean_texts[6]),
            (4, clean_texts[6]),
        ],
    )
    docs = with_conflicting_columns(
        df.selectExpr("*", "string(NULL) AS lang", "bigint(NULL) AS n_chars")
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tables).cache()
    assert result.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(result)
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")
    ] == expected_ids


@pytest.mark.parametrize("name", ["toxicity", "quality", "line_dedup", "near_dedup"])
def test_stage_processes_long_texts_without_truncation(spark, corpus, name):
    rng = random.Random(9)
    long_text = random_text(rng, 10_000)
    rejected_texts = {
        "toxicity": f"{long_text} Zorch.",
        "quality": long_text[:5_000] + " SPAM$$$" * 100_000,
        "line_dedup": f"{long_text}.",
        "near_dedup": f"{random_text(rng, 200)} {long_text}",
    }
    docs = documents(
        spark,
        [
            (1, long_text[:1_000] if name == "quality" else long_text),
            (2, rejected_texts[name]),
        ],
    )
    assert collect_sorted_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs, corpus[0]), "doc_id"
    ) == [(1,)]


def test_empty_corpus_returns_no_sequences(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        queries.read(spark, corpus[0], name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
