import random
from itertools import combinations

import pytest

from fraglens.llm import minhash, queries, sql
from fraglens.llm.group_links import spanning_links
from fraglens.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    find_connected_components,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def shingles(text: str, size: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
    ]
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(sets, edges).items()
    ]


def edited(rng: random.Random, original: list[str], n_edits: int) -> list[str]:
    words = list(original)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.random()}"
    return words


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with a large near-threshold group, a chain of edits, partially overlapping texts and small groups."""
    rng = random.Random(1)
    base_words = random_words(rng, 120)
    shared_prefix = random_words(rng, 70)
    chain = [random_words(rng, 100)]
    for _ in range(40):
        chain.append(edited(rng, chain[-1], 2))
    large_group = [edited(rng, base_words, rng.randint(0, 5)) for _ in range(150)]
    variants = [edited(rng, member, 1) for member in large_group[:50]]
    small_groups = [
        edited(rng, original, rng.randint(0, 3))
        for original in [random_words(rng, 80) for _ in range(25)] * 3
    ]
    texts = [
        *large_group,
        *variants,
        *chain,
        *(shared_prefix + random_words(rng, rng.randint(2, 30)) for _ in range(60)),
        *small_groups,
    ]
    return list(
        zip(
            rng.sample(range(-1000, 1000), len(texts)),
            map(" ".join, texts),
            strict=True,
        )
    )


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows)), brute_force_dedup(rows, 5)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_all_matches_when_posting_lists_and_groups_exceed_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "POSTINGS_PER_BLOCK", 12)
    monkeypatch.setattr(minhash, "TEXT_BYTES_PER_BLOCK", 30_000)
    rows = make_near_duplicate_corpus()
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(4)),
        brute_force_dedup(rows, 4),
    )


def test_pages_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    rng, candidate_counts = random.Random(3), []
    template = random_words(rng, 100)
    texts = [" ".join(template + random_words(rng, 18)) for _ in range(200)]
    rows = list(enumerate([*texts, f"{texts[0]} again"]))

    def spy_spanning_links(members_df, *args):
        candidate_counts.append(members_df.count())
        return spanning_links(members_df, *args)

    monkeypatch.setattr(minhash, "TEXT_BYTES_PER_BLOCK", 30_000)
    monkeypatch.setattr(minhash, "spanning_links", spy_spanning_links)
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows)), brute_force_dedup(rows, 5)
    )
    assert candidate_counts[-1] == 2


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    texts = ["a b c d", "A\tb\x0bc \n D e", "p q r", "p q r s", "É", "é", "x y", "x y"]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(shingle_words=1)
    )
    assert [
        root for _, root in collect_sorted_rows(groups_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4, 5, 6, 7]


def test_handles_edge_case_rows(spark):
    long_doc = random_words(random.Random(2), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "TWO  words"),
        (5, "TWO  words"),
        (None, "two words"),
    ]
    rows += [
        (6, "two"),
        (7, " ".join(long_doc)),
        (8, " ".join(long_doc[:140_000])),
        (9, " ".join(long_doc[:100_000])),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    expected_short_docs = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (5, 1, 4, False),
    ]
    assert_same_rows(
        groups_df,
        [*expected_short_docs, (None, 1, None, True), *brute_force_dedup(rows[-4:], 5)],
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(3, "the same"), (2, "The same"), (1, None), (None, "the same")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[1:])


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_min_collisions_scales_with_similarity_threshold():
    assert [
        SimilarityConfig(threshold=threshold).min_collisions
        for threshold in (0.5, 0.8, 1)
    ] == [15, 36, 64]
    with pytest.raises(ValueError, match="enough coordinates"):
        SimilarityConfig(threshold=0.05)


def test_sample_corpus_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.document_groups(spark, tables),
        run_sql(tables, sql.get_query_sql("document_groups")),
    )
