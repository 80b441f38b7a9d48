import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fraglens.llm import queries
from fraglens.llm.quality import (
    QualityModel,
    drop_poor_quality,
    fit_quality,
    score_quality,
)
from fraglens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from fraglens.workspace import create_literal_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_sorted_rows

# Made-up words that stand in for toxic terms.
TOXIC_WORDS = ["zorch", "quaggle", "blyxx", "ŋarf"]


def random_toxic_sentence(rng: random.Random) -> str:
    return (
        " ".join(
            [*random_words(rng, 3), rng.choice(TOXIC_WORDS), *random_words(rng, 3)]
        ).capitalize()
        + "!"
    )


def random_low_quality_text(rng: random.Random) -> str:
    words = random_words(rng, rng.randint(30, 200))
    variants = (
        [f"{word.upper()}!!" for word in words],
        words[:2] * 40,
        [f"{word} | 1" for word in words],
    )
    return " ".join(rng.choice(variants))


def create_labels_df(spark, values: list[int]):
    rows = [(doc_id, value, value) for doc_id, value in enumerate(values)]
    return create_literal_df(spark, rows, "doc_id bigint, toxic int, quality int")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(0)
    is_toxic = [int(i % 6 == 0) for i in range(600)]
    texts = [
        f"{random_text(rng, 5)} {random_toxic_sentence(rng) * toxic} {random_text(rng, 4)}"
        for toxic in is_toxic
    ]
    return fit_toxicity(
        documents(spark, enumerate(texts)), create_labels_df(spark, is_toxic)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(0)
    is_good = [int(i % 5 > 0) for i in range(400)]
    texts = [
        random_text(rng, rng.randint(1, 40)) if good else random_low_quality_text(rng)
        for good in is_good
    ]
    return fit_quality(
        documents(spark, enumerate(texts)), create_labels_df(spark, is_good)
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(
    spark, toxicity_model
):
    rng = random.Random(1)
    injected = [[random_toxic_sentence(rng) for _ in range(i % 3)] for i in range(60)]
    texts = [
        " ".join(
            [
                "Ünï 😀.",
                *(f"{random_text(rng, 3)} {sentence}" for sentence in sentences),
                random_text(rng, 2),
            ]
        )
        for sentences in injected
    ]
    scored = sorted(
        score_toxicity(documents(spark, enumerate(texts)), toxicity_model).collect()
    )
    for row, sentences in zip(scored, injected, strict=True):
        assert [
            row.text[span.start : span.end] for span in row.toxicity.sentences
        ] == sentences
        clean_probability = np.prod([1 - span.score for span in row.toxicity.sentences])
        assert row.toxicity.score == pytest.approx(1 - clean_probability, abs=0.02)


def test_toxicity_filter_scans_full_text_and_keeps_edge_case_rows(
    spark, toxicity_model
):
    long_text = random_text(random.Random(2), 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " .\n"),
        (None, "Same."),
        (None, "Same."),
        (4, long_text),
        (5, f"{long_text}\nQUAGGLE"),
    ]
    filtered = drop_toxic(
        with_conflicting_columns(documents(spark, rows)), toxicity_model
    )
    assert_conflicting_columns_preserved(filtered)
    assert collect_sorted_rows(filtered, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_quality_filter_generalizes_to_unseen_documents(spark, quality_model):
    rng = random.Random(3)
    texts = [random_text(rng, rng.randint(1, 60)) for _ in range(100)] + [
        random_low_quality_text(rng) for _ in range(50)
    ]
    filtered = drop_poor_quality(documents(spark, enumerate(texts)), quality_model)
    assert collect_sorted_rows(filtered, "doc_id") == [
        (doc_id,) for doc_id in range(100)
    ]


def test_quality_scoring_handles_edge_case_rows(spark, quality_model):
    good_text = random_text(random.Random(4), 8)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, good_text),
        (4, good_text),
        (None, good_text),
        (5, "SPAM!! " * 400_000),
        (6, "😀"),
    ]
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows)), quality_model
    )
    assert_conflicting_columns_preserved(scored)
    scores = [row.quality_score for row in scored.collect()]
    assert scores[:3] == [0, 0, 0]
    assert scores[3] == scores[4] == scores[5] > 0.5 > scores[6]
    assert 0 <= scores[7] <= 1


def test_quality_scores_match_regularized_gaussian_posteriors():
    rng = np.random.default_rng(0)
    labels = (rng.random(300) < 0.7).astype(int)
    points = (
        rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) * (3 - 2 * labels[:, None])
        + labels[:, None]
    )
    class_covs = [np.cov(points[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(class_covs, axis=0, weights=np.bincount(labels))
    densities = []
    for label in (0, 1):
        covariance = 0.9 * (0.8 * class_covs[label] + 0.2 * pooled_cov) + 0.1 * np.diag(
            points.var(axis=0)
        )
        centred = points - points[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (np.sum(labels == label) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    scores = QualityModel.of(points, labels, pooling=0.2, ridge=0.1).scores(points)
    np.testing.assert_allclose(scores, densities[1] / sum(densities), atol=1e-9)


@pytest.mark.parametrize("values", [[], [0, 0], [1, 1], [0, 1]])
def test_fitting_handles_few_or_no_labels(spark, values):
    docs = documents(spark, [(0, "Some words."), (1, None)])
    labels = create_labels_df(spark, values)
    scored = score_quality(
        score_toxicity(docs, fit_toxicity(docs, labels)), fit_quality(docs, labels)
    )
    assert all(
        0 <= row.toxicity.score < 0.3 and 0 <= row.quality_score <= 1
        for row in scored.collect()
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    labels = create_labels_df(spark, [0, 1])
    assert (
        collect_sorted_rows(
            score_quality(
                score_toxicity(docs, fit_toxicity(docs, labels)),
                fit_quality(docs, labels),
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_held_out_f1_meets_threshold_on_sample_corpus(
    spark, data_root, query, label, least_f1
):
    tables = str(data_root / "sf0.1")
    scored = (
        query(spark, tables)
        .filter("held_out")
        .join(queries.read(spark, tables, "labels"), "doc_id")
    )
    y_pred, y_true = np.array(collect_sorted_rows(scored, "predicted", label)).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= least_f1


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, query):
    tables = str(data_root / "sf0.001")
    scored = query(spark, tables).select("doc_id", "held_out", "score")
    flipped = {
        name: when(col("held_out"), 1 - col(name)).otherwise(col(name))
        for name in ("toxic", "quality")
    }
    labels = (
        queries.read(spark, tables, "labels")
        .join(scored, "doc_id")
        .withColumns(flipped)
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read(spark, tables, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        query(spark, str(tmp_path)), *scored.columns
    ) == collect_sorted_rows(scored)
