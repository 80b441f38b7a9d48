"""Corpus-wide line deduplication, matching earlier lines exactly or within a small edit distance.

Exact duplicates are first reduced to their earliest occurrence. Two lines within `k` edits of each other become equal
after deleting up to `k` characters from each. Each line therefore emits hashes of all its deletion variants, lines
that share a hash become candidate pairs, and their edit distance is verified on the text.

A line has as many variants per edit as it has characters, and few lines have a near-duplicate, so lines are
prefiltered. If a line is split into `k + 1` segments, `k` edits leave at least one intact. Lines that share no such
segment with another line can therefore skip variant generation without losing matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_repeat,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fraglens.functions.scalars import with_pushdown_barrier
from fraglens.llm.arrays import GOLDEN_RATIO, mix64
from fraglens.workspace import (
    cleanup_shuffle_files,
    get_shuffle_partitions,
    stage_table,
)

MAX_EDITS = 1
MIN_NEAR_LENGTH = 10
VARIANTS_PER_BATCH = 100_000

_INVERSE_BASE = pow(int(GOLDEN_RATIO), -1, 1 << 64)


def dedup_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_length: int = MIN_NEAR_LENGTH,
) -> DataFrame:
    """Remove lines from `text` that are within `max_edits` edits of any earlier line, including removed ones.

    An edit inserts, deletes or replaces one character. Lines are split on `\\n`, ordered by `doc_id` and then line
    number, and compared after trimming spaces, tabs and `\\r` from both ends. Lines shorter than `min_near_length`
    must match exactly, since a single edit changes their meaning. Blank lines are always kept.
    The cost for a line with a near-duplicate grows as its length to the power of `max_edits`.

    Returns every row with all its columns, the updated `text`, and `removed_lines`, the zero-based indices of the
    removed lines (overwriting any column of that name). Null and empty texts are unchanged, and a text with all lines
    removed becomes empty. Rows with the same id and text count as one document and get the same result. Different
    texts with the same id are ordered by hash, and null ids sort first. Empty input produces empty output.
    """
    if max_edits < 0:
        raise ValueError(f"The number of edits can't be {max_edits}")
    document_key = struct("doc_id", xxhash64("text").alias("digest"))
    rows = documents.select(document_key.alias("document"), struct("*").alias("row"))
    distinct_lines = stage_table(
        _earliest_occurrences(rows, max_edits, max(min_near_length, max_edits + 1))
    )
    candidate_positions = stage_table(_filter_by_shared_segment(distinct_lines))
    cleanup_shuffle_files(documents.sparkSession)

    candidates = _join_line_text(candidate_positions, rows)
    near_duplicates = _verify_pairs(
        _find_candidate_pairs(
            _generate_deletion_variants(candidates, max_edits), max_edits
        ),
        candidates,
        max_edits,
    )
    retained_lines = _group_by_document(
        distinct_lines.select("place").join(near_duplicates, "place", "left_anti")
    )
    return _rebuild_documents(rows.join(retained_lines, "document", "left"))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _earliest_occurrences(
    rows: DataFrame, max_edits: int, min_near_length: int
) -> DataFrame:
    """Return each distinct line's earliest position (`place`) and `segments`, combining duplicates map-side."""
    line, length = col("line"), col("length")
    return (
        rows.select(
            "document", posexplode(split("row.text", "\n")).alias("line_no", "line")
        )
        .select(
            struct("document", "line_no").alias("place"), _trim_line(line).alias("line")
        )
        .filter(line != "")
        .withColumn("length", F.length(line))
        .select(
            "place",
            xxhash64(line).alias("line_hash"),
            F.hash(line).alias("second_hash"),
            when(
                length >= min_near_length, _segment_keys(line, length, max_edits)
            ).alias("segments"),
        )
        .groupBy("line_hash", "second_hash")
        .agg(F.min("place").alias("place"), F.first("segments").alias("segments"))
        .select("place", "segments")
    )


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Hash the line's segments and each substring that could be a segment of an equal-length or shorter near-duplicate.

    At least one intact segment has no more edits than segments on each side of it, which bounds its shift.
    """
    keys = []
    for length_diff in range(max_edits + 1) if max_edits else ():
        bounds = [
            floor((length - length_diff) * i / (max_edits + 1)).cast("int")
            for i in range(max_edits + 2)
        ]
        for segment in range(max_edits + 1):
            n_following = max_edits - segment
            size = bounds[segment + 1] - bounds[segment]
            for shift in range(
                max(-segment, length_diff - n_following),
                min(segment, length_diff + n_following) + 1,
            ):
                substring = F.substring(line, bounds[segment] + shift + 1, size)
                keys.append(xxhash64(length - length_diff, lit(segment), substring))
    return array(*keys).cast("array<bigint>")


def _filter_by_shared_segment(distinct_lines: DataFrame) -> DataFrame:
    segments = distinct_lines.select("place", explode("segments").alias("segment"))
    # Materialize this side so Spark can split skewed join partitions when many lines share a segment.
    shared_segments = stage_table(
        segments.groupBy("segment").count().filter(col("count") > 1)
    )
    return segments.join(
        shared_segments.hint("shuffle_hash"), "segment", "left_semi"
    ).select("place")


def _group_by_document(positions: DataFrame) -> DataFrame:
    line_nos = collect_set("place.line_no").alias("line_nos")
    return (
        positions.groupBy(col("place.document").alias("document"))
        .agg(line_nos)
        .hint("shuffle_hash")
    )


def _join_line_text(positions: DataFrame, rows: DataFrame) -> DataFrame:
    """Look up the `line` at each `place`. This join and the final rebuild share one shuffle of texts by document."""

    def get_line(line_no: Column) -> Column:
        position = struct("document", line_no.alias("line_no"))
        return struct(
            position.alias("place"), _trim_line(col("lines")[line_no]).alias("line")
        )

    return (
        _with_split_lines(rows.join(_group_by_document(positions), "document"))
        .select(inline(transform("line_nos", get_line)))
        .distinct()
        .repartition(get_shuffle_partitions(rows.sparkSession), "place")
    )


def _with_split_lines(rows: DataFrame) -> DataFrame:
    """Split each row's text into `lines`, using two optimizer barriers to prevent counterproductive rewrites.

    Wrapping the row in a one-element array that depends on `line_nos` prevents column pruning before the join, so
    both joins reuse one shuffle. The generator prevents the split from being inlined into per-line lookups.
    """
    text = array_repeat("row", least(array_size("line_nos"), lit(1)))[0]["text"]
    return rows.withColumn("lines", with_pushdown_barrier(split(text, "\n")))


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per line and variant: `place`, `variant` hash, `n_deleted` and `gaps` (deletion position hash)."""
    schema = StructType(
        [
            lines.schema["place"],
            *StructType.fromDDL("variant bigint, gaps bigint, n_deleted int"),
        ]
    )
    return lines.mapInArrow(partial(_emit_variants, max_edits), schema)


def _emit_variants(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(positions: pa.Array, chunks: list[tuple]) -> pa.RecordBatch:
        rows, variants, gap_hashes, n_deleted = zip(*chunks, strict=True)
        sizes = list(map(len, variants))
        return pa.record_batch(
            {
                "place": positions.take(np.repeat(rows, sizes)),
                "variant": np.concatenate(variants).view(np.int64),
                "gaps": np.concatenate(gap_hashes),
                "n_deleted": np.repeat(n_deleted, sizes).astype(np.int32),
            }
        )

    for batch in batches:
        chunks, n_buffered = [], 0
        for row, line in enumerate(batch["line"].cast(pa.large_binary())):
            for chunk in _hash_deletion_variants(
                line.as_py().decode(errors="replace"), max_edits
            ):
                chunks.append((row, *chunk))
                n_buffered += len(chunk[0])
                if n_buffered >= VARIANTS_PER_BATCH:
                    yield build_batch(batch["place"], chunks)
                    chunks, n_buffered = [], 0
        if chunks:
            yield build_batch(batch["place"], chunks)


def _hash_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield polynomial hashes of all deletion variants of a line, without building the variant strings.

    A deletion shifts all later characters left by one position, which divides their terms by the base.
    """
    code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
    prefix_hashes = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        mix64(code_points + 1) * np.cumprod(np.full(len(code_points), GOLDEN_RATIO)),
        out=prefix_hashes[1:],
    )
    inverse_powers = np.array(
        [pow(_INVERSE_BASE, shift, 1 << 64) for shift in range(max_edits + 1)],
        np.uint64,
    )

    yield prefix_hashes[-1:], np.zeros(1, np.int64), 0
    for n_deleted in range(1, max_edits + 1):
        for prior_deletions in combinations(range(len(code_points) - 1), n_deleted - 1):
            starts = np.array([-1, *prior_deletions]) + 1
            partial_hash = (
                (prefix_hashes[list(prior_deletions)] - prefix_hashes[starts[:-1]])
                * inverse_powers[: len(prior_deletions)]
            ).sum()
            last_deletion = np.arange(starts[-1], len(code_points))
            head = prefix_hashes[last_deletion] - prefix_hashes[starts[-1]]
            tail = prefix_hashes[-1] - prefix_hashes[last_deletion + 1]
            hashes = (
                partial_hash
                + head * inverse_powers[n_deleted - 1]
                + tail * inverse_powers[n_deleted]
            )
            yield hashes, last_deletion ^ (
                hash(prior_deletions) if prior_deletions else 0
            ), n_deleted


def _find_candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Return enough (`later`, `earlier`) position pairs of lines sharing a variant to find every near-duplicate.

    Lines with the same deletion positions are all near-duplicates of each other, so each is paired only with the
    earliest. Lines with different deletion positions can match through this variant only if one has fewer than
    `max_edits` deletions. A variant's group contains distinct, nearly identical lines, so its size is bounded by
    the alphabet regardless of corpus size.
    """
    variant_window = Window.partitionBy("variant")
    gaps_window = Window.partitionBy("variant", "n_deleted", "gaps")
    under_limit_positions = collect_list(
        when(col("n_deleted") < max_edits, col("place"))
    ).over(variant_window)
    return (
        variants.withColumn("n_equal", count("*").over(variant_window))
        .filter(col("n_equal") > 1)
        .select(
            "place",
            array_append(under_limit_positions, F.min("place").over(gaps_window)).alias(
                "partners"
            ),
        )
        .select("place", explode("partners").alias("partner"))
        .filter(col("place") != col("partner"))
        .select(
            greatest("place", "partner").alias("later"),
            least("place", "partner").alias("earlier"),
        )
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the later `place` of each candidate pair whose edit distance is at most `max_edits`."""

    def check_edit_distance(first: pa.Array, second: pa.Array) -> pa.Array:
        decoded = (
            [line.decode(errors="replace") for line in side.to_pylist()]
            for side in (first, second)
        )
        return pa.array(
            [
                is_within_edit_distance(left, right, max_edits)
                for left, right in zip(*decoded, strict=True)
            ],
            pa.bool_(),
        )

    for side in ("earlier", "later"):
        pairs = pairs.join(
            lines.select("place", col("line").cast("binary")).toDF(
                side, f"{side}_line"
            ),
            side,
        )
    is_near_duplicate = arrow_udf(check_edit_distance, "boolean")(
        "earlier_line", "later_line"
    )
    return pairs.filter(is_near_duplicate).select(col("later").alias("place"))


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most `max_edits`. Linear in string length, unlike a full DP table."""
    if first == second or max_edits == 0:
        return first == second
    prefix_len = len(commonprefix([first, second]))
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            first[prefix_len + i :], second[prefix_len + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def _rebuild_documents(rows: DataFrame) -> DataFrame:
    """Rebuild the original rows, keeping only blank lines and the lines listed in `line_nos`."""
    all_line_nos = transform("lines", lambda _, line_no: line_no)
    blank_line_nos = F.filter(
        all_line_nos, lambda line_no: _trim_line(col("lines")[line_no]) == ""
    )
    empty_array = array().cast("array<int>")
    retained_line_nos = sort_array(
        concat(blank_line_nos, coalesce("line_nos", empty_array))
    )
    text = array_join(transform("staying", lambda line_no: col("lines")[line_no]), "\n")
    removed_line_nos = coalesce(array_except(all_line_nos, "staying"), empty_array)
    row = (
        col("row").withField("text", text).withField("removed_lines", removed_line_nos)
    )
    return (
        _with_split_lines(rows)
        .withColumn("staying", retained_line_nos)
        .select(row.alias("row"))
        .select("row.*")
    )
