"""Near-duplicate document detection using the Jaccard similarity of word shingles.

Each distinct shingle set is added to an inverted index keyed by the coordinates and values of its MinHash
signature. Prefix filtering limits the comparisons: two sets with enough collisions must share a posting list in
their prefixes (each set's few shortest lists), so only those lists are merged. Long lists, caused by shared
boilerplate, are skipped, and their collisions are counted from the signatures. Sets that reach the collision
threshold form candidate groups, within which matches are verified on the full shingle sets. Neither step
enumerates all pairs in a group; see `fraglens.llm.group_links`.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from fraglens.llm.arrays import (
    GOLDEN_RATIO,
    RaggedArray,
    is_ascii_space,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    hash_spans,
)
from fraglens.llm.components import connected_components
from fraglens.llm.group_links import spanning_links
from fraglens.llm.texts import blocks, map_texts, make_struct_array, to_utf8_bytes
from fraglens.operators.joins import join_dimension
from fraglens.workspace import stage_table, staging, create_staging_folder

POSTINGS_PER_BLOCK = 2_000
TEXT_BYTES_PER_BLOCK = 2 << 20
# Fixed overhead added to each document's weight, to bound the number of pairs in a block of short documents.
BYTES_PER_DOCUMENT = 2_000
# For groups of at least this many blocks, counting shingles is cheaper than comparing members that cannot match.
MIN_BLOCKS_TO_PREFILTER = 8

_FINGERPRINT_COLUMNS = ["set_key", "set_check"]
_SIGNATURE_SCHEMA = "n_shingles bigint, set_key bigint, set_check bigint, signature array<bigint>, sketch binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.

    `miss_chance` bounds the false negative probability at the threshold; more similar pairs are missed far less
    often. Increasing `n_coordinates` produces more postings but fewer false positive candidates to verify.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_coordinates: int = 64
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.min_collisions < 1
        ):
            raise ValueError(
                f"{self} needs a word per shingle, a threshold in (0, 1], and enough coordinates for it"
            )

    @property
    def min_collisions(self) -> int:
        """The minimum number of signature collisions for a candidate pair, derived from the binomial CDF."""
        n, p = self.n_coordinates, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_chance for probability in cdf)


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and a `kept` flag
    for every input row, including duplicate rows. Ids must be integers.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts as a
    single shingle. Null texts and texts without words have no shingles. These rows, and rows with a null id, never
    match and are kept. If an id has several texts, matches on any of them apply to that id. Other columns are
    ignored, and empty input gives empty output.
    """
    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    minhash_col = map_texts(
        "text", partial(_minhash_texts, similarity), _SIGNATURE_SCHEMA
    )
    output_folder = create_staging_folder(documents.sparkSession)
    with staging():
        signatures_df = stage_table(
            texts_df.select("doc_id", minhash_col.alias("signed")).select(
                "doc_id", "signed.*"
            )
        )
        valid_df = signatures_df.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        canonical_df = stage_table(
            valid_df.groupBy(*_FINGERPRINT_COLUMNS, "n_shingles").agg(
                F.min("doc_id").alias("doc_id")
            )
        )

        groups_df = _find_candidate_groups(valid_df, similarity)
        near_matches_df = _verify_candidates(
            canonical_df.join(groups_df, "set_key").join(texts_df, "doc_id"), similarity
        )
        exact_matches_df = valid_df.join(
            canonical_df.withColumnRenamed("doc_id", "root"), _FINGERPRINT_COLUMNS
        )
        roots_df = connected_components(
            near_matches_df.unionByName(
                exact_matches_df.select(col("doc_id").alias("id"), "root")
            )
        )
        result_df = signatures_df.join(
            roots_df, signatures_df["doc_id"] == roots_df["id"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return stage_table(result_df, output_folder)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each group from `find_near_duplicate_groups`, preserving all columns."""
    duplicates_df = find_near_duplicate_groups(documents, similarity).filter(
        ~col("kept")
    )
    return documents.join(
        duplicates_df, documents["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def _build_shingle_sets(texts: RaggedArray, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    lowercased = texts.values | (
        ((texts.values >= ord("A")) & (texts.values <= ord("Z"))).view(np.uint8) << 5
    )
    words = find_runs(~is_ascii_space(lowercased), texts.offsets)
    n_words = np.diff(words.offsets)

    # Zero-pad texts that are shorter than one shingle.
    offsets = lengths_to_offsets(np.maximum(n_words, shingle_words))
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = hash_spans(
        lowercased, words.starts, words.ends
    )
    shingles = np.zeros(offsets[-1], np.uint64)
    for word_idx in range(shingle_words):
        shingles = mix64(shingles + padded[word_idx : word_idx + len(shingles)])

    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    spans = zip(offsets[:-1], offsets[:-1] + counts, strict=True)
    return [_sorted_distinct(shingles[start:end]) for start, end in spans]


def _sorted_distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first]


def _compute_signatures(
    shingle_sets: list[np.ndarray], n_coordinates: int
) -> np.ndarray:
    """Compute MinHash signatures. Each value hashes a coordinate with the minimum shingle under its permutation."""
    seeds = mix64(np.arange(1, n_coordinates + 1, dtype=np.uint64) * GOLDEN_RATIO)
    multipliers = (seeds.astype(np.uint32) | 1)[:, None]
    min_shingles = np.zeros((len(shingle_sets), n_coordinates), np.uint64)
    for row, shingles in enumerate(shingle_sets):
        if len(shingles):
            low_bits = shingles.astype(np.uint32)
            step = max((1 << 20) // len(shingles), 1)
            for start in range(0, n_coordinates, step):
                min_shingles[row, start : start + step] = shingles[
                    (multipliers[start : start + step] * low_bits).argmin(axis=1)
                ]
    return mix64(min_shingles + seeds)


def _minhash_texts(similarity: SimilarityConfig, texts: RaggedArray) -> pa.Array:
    """Return each shingle set's size, 128-bit fingerprint, signature and sketch (the low byte of each coordinate)."""
    shingle_sets = _build_shingle_sets(texts, similarity.shingle_words)
    shingles = RaggedArray.from_rows(shingle_sets)
    signatures = _compute_signatures(shingle_sets, similarity.n_coordinates).ravel()
    offsets = np.arange(len(shingle_sets) + 1) * similarity.n_coordinates
    return make_struct_array(
        n_shingles=shingles.lengths,
        set_key=shingles.sums(np.uint64).view(np.int64),
        set_check=RaggedArray(mix64(shingles.values), shingles.offsets)
        .sums(np.uint64)
        .view(np.int64),
        signature=RaggedArray(signatures.view(np.int64), offsets).to_lists(),
        sketch=RaggedArray(signatures.astype(np.uint8), offsets).to_binary(),
    )


def _find_candidate_groups(
    signed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a candidate `group` to each `set_key` that reaches the collision threshold with another set."""
    distinct_df = signed.select("set_key", "signature").dropDuplicates(["set_key"])
    postings_df = distinct_df.select("set_key", explode("signature").alias("list"))
    shared_lists_df = postings_df.groupBy("list").count().filter(col("count") > 1)

    # Singleton posting lists sort first in a set's prefix and yield no candidates, so they can be skipped.
    prefix_length = size("lists") - similarity.min_collisions + 1
    prefixes_df = (
        postings_df.join(shared_lists_df.hint("shuffle_hash"), "list")
        .groupBy("set_key")
        .agg(sort_array(collect_list(struct("count", "list"))).alias("lists"))
        .filter(prefix_length > 0)
        .join(signed.select("set_key", "sketch").dropDuplicates(["set_key"]), "set_key")
        .select(
            explode(F.slice("lists.list", 1, prefix_length)).alias("group"),
            col("set_key").alias("id"),
            lit(1).alias("weight"),
            "sketch",
        )
    )
    matcher_factory = partial(_make_collision_matcher, similarity.min_collisions)
    roots_df = connected_components(
        spanning_links(stage_table(prefixes_df), matcher_factory, POSTINGS_PER_BLOCK)
    )
    return roots_df.select(
        explode(array("id", "root")).alias("set_key"), col("root").alias("group")
    ).distinct()


def _make_collision_matcher(min_collisions: int, postings: pa.RecordBatch) -> Callable:
    sketches = RaggedArray.from_binary(postings["sketch"]).values.reshape(
        len(postings), -1
    )
    return partial(_has_min_collisions, sketches, min_collisions)


def _has_min_collisions(
    signatures: np.ndarray, min_collisions: int, row: int, others: np.ndarray
) -> np.ndarray:
    """Return the indices in `others` that have at least `min_collisions` collisions with `row`.

    Sketches collide wherever their full signatures do, so passing sketches adds no false negatives.
    """
    return others[(signatures[others] == signatures[row]).sum(axis=1) >= min_collisions]


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    weight = (zeroifnull(octet_length("text")) + BYTES_PER_DOCUMENT).alias("weight")
    members_df = candidates.select(
        "group",
        col("doc_id").alias("id"),
        weight,
        "n_shingles",
        to_utf8_bytes("text").alias("text"),
    )
    members_df = _drop_unmatchable_members(stage_table(members_df), similarity)
    return spanning_links(
        members_df, partial(_make_jaccard_matcher, similarity), TEXT_BYTES_PER_BLOCK
    )


def _drop_unmatchable_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of very large groups that have too many unshared shingles to match any other member.

    Pages generated from one template are all candidates of each other and would otherwise be compared pairwise.
    """
    group_sizes_df = members.groupBy("group").agg(
        F.sum("weight").alias("total"), F.min("n_shingles").alias("smallest")
    )
    large_groups_df = stage_table(
        group_sizes_df.filter(
            col("total") >= MIN_BLOCKS_TO_PREFILTER * TEXT_BYTES_PER_BLOCK
        )
    )
    if large_groups_df.count() == 0:
        return members

    member_key = xxhash64("group", "id", "text")
    n_unshared = col("count")
    n_shared = col("size") - n_unshared
    # Upper bound: the best match would contain every shared shingle and be as small as the group's sets allow.
    max_similarity = n_shared / (n_unshared + greatest(n_shared, "smallest"))
    unmatchable_df = (
        join_dimension(members, large_groups_df, ["group"])
        .withColumn(
            "set",
            map_texts(
                "text",
                partial(_build_shingle_lists, similarity.shingle_words),
                "array<bigint>",
            ),
        )
        .select(
            "group",
            "smallest",
            member_key.alias("member"),
            size("set").alias("size"),
            "set",
        )
        .withColumn("shingle", explode("set"))
        .groupBy("group", "smallest", "shingle")
        .agg(
            count("*").alias("n_holders"),
            F.min("member").alias("member"),
            F.min("size").alias("size"),
        )
        .filter(col("n_holders") == 1)
        .groupBy("member", "size", "smallest")
        .count()
        .filter(max_similarity < similarity.threshold)
    )
    return stage_table(
        members.join(
            unmatchable_df.select("member"), member_key == col("member"), "left_anti"
        )
    )


def _build_shingle_lists(shingle_words: int, texts: RaggedArray) -> pa.Array:
    return RaggedArray.from_rows(
        [hashes.view(np.int64) for hashes in _build_shingle_sets(texts, shingle_words)]
    ).to_lists()


def _make_jaccard_matcher(
    similarity: SimilarityConfig, members: pa.RecordBatch
) -> Callable:
    texts, shingle_sets = members["text"], []
    for rows in blocks(RaggedArray.from_binary(texts).offsets):
        shingle_sets += _build_shingle_sets(
            RaggedArray.from_binary(texts[rows]), similarity.shingle_words
        )
    signatures = _compute_signatures(shingle_sets, similarity.n_coordinates)
    min_collisions = similarity.min_collisions
    shingles = RaggedArray.from_rows(shingle_sets)
    threshold = Fraction(str(similarity.threshold))

    def find_matches(row: int, others: np.ndarray) -> np.ndarray:
        row_set = shingles[row]
        others = _has_min_collisions(
            signatures, min_collisions, row, others if len(row_set) else others[:0]
        )
        other_sets = shingles.take(others)
        is_shared = (
            row_set.take(np.searchsorted(row_set, other_sets.values), mode="clip")
            == other_sets.values
        )
        n_shared = RaggedArray(is_shared, other_sets.offsets).sums()
        return others[
            n_shared * threshold.denominator
            >= (len(row_set) + other_sets.lengths - n_shared) * threshold.numerator
        ]

    return find_matches
