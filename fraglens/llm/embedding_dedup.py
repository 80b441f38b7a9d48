"""Near-duplicate vector detection by cosine similarity, partitioned into spherical k-means cells.

Each vector is assigned to the cell of its nearest centroid. If two linked vectors are in different cells, one of
them is within half the threshold angle of the boundary between those cells. Each vector therefore also probes every
cell whose boundary is that close, so no link is missed regardless of centroid quality. Cells are compared in
blocks of bounded size, which emit link counts and a spanning forest instead of pairs.

Vectors within half the threshold angle of their centroid are all linked to each other. They form the cell's core,
which is treated as a separate cell and compared only with the vectors that probe it. A large cluster of
near-duplicates therefore takes linear time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from fraglens.llm.arrays import RaggedArray, lengths_to_offsets, offsets_to_row_indices
from fraglens.llm.components import connected_components, union_components
from fraglens.llm.numbering import hash_sample
from fraglens.llm.texts import map_batches, make_struct_array
from fraglens.llm.vectors import (
    as_matrix,
    get_most_common_dimension,
    is_valid_vector,
    normalize_rows,
)
from fraglens.operators.joins import join_dimension
from fraglens.workspace import stage_table, staging, create_staging_folder

COSINE_THRESHOLD = 0.93
MAX_CELLS = 4096
# Maximum number of vectors used to fit the centroids.
MAX_SAMPLE_SIZE = 32_768
SAMPLES_PER_CELL = 256
N_KMEANS_STEPS = 10
VECTORS_PER_BLOCK = 4096
PRODUCTS_PER_STEP = 1 << 20

# Safety margin applied to cosine bounds to absorb floating-point error.
_ROUNDING_TOLERANCE = 1e-7
_FINGERPRINT_COLUMNS = ["key", "check"]
_CELL_KEY_COLUMNS = ["scope", "cell"]
_LINK_COUNT_SCHEMA = "key bigint, check bigint, n_links bigint, id bigint, root bigint"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: str | None = None,
    n_cells: int | None = None,
    reach: float = 1.0,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Link rows whose `embedding`s have a cosine similarity of at least `threshold`, in double precision.

    Returns `vec_id`, `n_links` (number of other rows directly linked), `component_id` (smallest id in the connected
    component) and `kept` (whether the row is that representative) for each row. If `within` is set, rows are compared
    only when that column is equal and not null. A row has no links and is kept if its id is null, or if its vector is
    null, zero, non-finite, contains a null, or doesn't have the most common dimension. Duplicate rows are all
    returned and link to each other. Other columns are ignored, and empty input produces empty output.

    `n_cells` defaults to a quarter of the square root of the size of the largest comparison group. A `reach` of 1
    finds every link. Smaller values shrink the probe distance across cell boundaries, trading recall for fewer probes.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must be a cosine above 0, not {threshold}")
    scope = lit(0) if within is None else col(within)
    is_eligible = (
        col("vec_id").isNotNull() & scope.isNotNull() & is_valid_vector("embedding")
    )
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        xxhash64(scope).alias("scope"),
        when(is_eligible, col("embedding")).alias("embedding"),
    )
    dimension, _ = get_most_common_dimension(rows.filter(col("embedding").isNotNull()))
    is_comparable = size("embedding") == dimension
    rows = rows.withColumns(
        {
            name: when(is_comparable, xxhash64(lit(name), "scope", "embedding"))
            for name in _FINGERPRINT_COLUMNS
        }
    )

    output_folder = create_staging_folder(vectors.sparkSession)
    with staging():
        distinct_vectors = stage_table(
            rows.filter(is_comparable)
            .groupBy(*_FINGERPRINT_COLUMNS, "scope")
            .agg(
                F.min("vec_id").alias("id"),
                count("*").alias("n_copies"),
                first("embedding").alias("embedding"),
            )
        )
        centres = fit_centroids(
            distinct_vectors,
            n_cells or _default_cell_count(distinct_vectors),
            threshold,
        )
        assignment = map_batches(
            "embedding",
            partial(_assign_cells, centres, threshold, reach),
            "home int, cells array<int>",
        )
        assigned = stage_table(
            distinct_vectors.withColumn("place", assignment).select(
                *distinct_vectors.columns, "place.*"
            )
        )
        tiles = _tiles(assigned, block_size).groupBy(
            *_CELL_KEY_COLUMNS, "resident_block", "guest_block"
        )
        tile_link_counts = tiles.applyInArrow(
            lambda tile: _compare(tile, threshold), _LINK_COUNT_SCHEMA
        )
        link_counts = stage_table(
            tile_link_counts.unionByName(
                _count_core_links(assigned.filter(col("home") >= len(centres)))
            )
        )
        return stage_table(
            _build_row_results(rows, distinct_vectors, link_counts), output_folder
        )


def drop_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = COSINE_THRESHOLD, within: str | None = None
) -> DataFrame:
    """Return the rows that `find_near_duplicate_vectors` keeps, with all their columns."""
    duplicates = find_near_duplicate_vectors(vectors, threshold, within).filter(
        ~col("kept")
    )
    return vectors.join(
        duplicates, vectors["vec_id"] == duplicates["vec_id"], "left_anti"
    )


def _default_cell_count(distinct_vectors: DataFrame) -> int:
    max_scope_size = (
        distinct_vectors.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
    )
    return min(math.ceil(math.sqrt(max_scope_size) / 4), MAX_CELLS)


def fit_centroids(
    distinct_vectors: DataFrame, n_cells: int, threshold: float
) -> np.ndarray:
    """Fit spherical k-means on at most `MAX_SAMPLE_SIZE` sampled vectors. Empty clusters keep their centroid.

    Near-duplicate initial centroids are dropped to avoid splitting a dense cluster across cells.
    """
    sample = (
        hash_sample(
            distinct_vectors, "key", min(SAMPLES_PER_CELL * n_cells, MAX_SAMPLE_SIZE)
        )
        .select("embedding")
        .toArrow()
    )
    if not len(sample):
        return np.empty((0, 0))
    points = normalize_rows(as_matrix(sample["embedding"]))
    centres = points[:n_cells]
    centres = centres[
        [
            (centres[:index] @ centre < threshold).all()
            for index, centre in enumerate(centres)
        ]
    ]
    for _ in range(N_KMEANS_STEPS):
        sums = np.zeros_like(centres)
        for chunk in np.array_split(
            points, math.ceil(len(points) * len(centres) / PRODUCTS_PER_STEP)
        ):
            np.add.at(sums, (chunk @ centres.T).argmax(axis=1), chunk)
        has_points = sums.any(axis=1)
        centres[has_points] = normalize_rows(sums[has_points])
    return centres


def _assign_cells(
    centres: np.ndarray, threshold: float, reach: float, vectors: pa.Array
) -> Iterator[pa.Array]:
    """Yield each vector's assigned cell (`home`) and the `cells` it probes. Core ids follow all regular cell ids."""
    half_angle = math.acos(threshold) / 2
    chunk_size = max(PRODUCTS_PER_STEP // len(centres), 1)
    for start in range(0, len(vectors), chunk_size):
        cosines = (
            normalize_rows(as_matrix(vectors[start : start + chunk_size])) @ centres.T
        )
        nearest = cosines.argmax(axis=1)
        max_cosine = cosines.max(axis=1)
        in_core = max_cosine > math.cos(half_angle) + _ROUNDING_TOLERANCE

        centre_distances = np.sqrt(np.maximum(2 - 2 * centres[nearest] @ centres.T, 0))
        near_boundary = (
            max_cosine[:, None] - cosines
            <= reach * math.sin(half_angle) * centre_distances + _ROUNDING_TOLERANCE
        )
        near_core = cosines >= math.cos(3 * half_angle) - _ROUNDING_TOLERANCE
        near_boundary[in_core] = False
        near_core[in_core, nearest[in_core]] = False
        probe_mask = np.hstack([near_boundary, near_core])
        cells = RaggedArray(
            np.nonzero(probe_mask)[1].astype(np.int32),
            lengths_to_offsets(probe_mask.sum(axis=1)),
        )
        yield make_struct_array(
            home=(nearest + len(centres) * in_core).astype(np.int32),
            cells=cells.to_lists(),
        )


def _count_core_links(members: DataFrame) -> DataFrame:
    """Count the links within each core. All members are linked, so no comparisons are needed."""
    cores = members.groupBy("scope", "home").agg(
        F.sum("n_copies").alias("n_rows"), F.min("id").alias("root")
    )
    n_links = (col("n_rows") - col("n_copies")).alias("n_links")
    return join_dimension(members, cores, ["scope", "home"]).select(
        *_FINGERPRINT_COLUMNS, n_links, "id", "root"
    )


def _tiles(placed: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of a cell's members (`resident_block`) with each block of its probes (`guest_block`).

    `cells` is null on probe rows.
    """
    probes = placed.withColumn("cell", explode("cells")).withColumn("cells", lit(None))
    cell_rows = placed.withColumn("cell", col("home")).unionByName(probes)
    is_member = col("cells").isNotNull()
    block_counts = cell_rows.groupBy(*_CELL_KEY_COLUMNS).agg(
        ceil(count_if(is_member) / block_size).alias("n_resident_blocks"),
        ceil(count_if(~is_member) / block_size).alias("n_guest_blocks"),
    )
    oversized_cells = stage_table(
        block_counts.filter("greatest(n_resident_blocks, n_guest_blocks) > 1")
    )

    def explode_block_ids(count_column: str, is_own_side: Column) -> Column:
        """Hash a row to one block on its own side, or replicate it to every block on the other side."""
        n_blocks = greatest(count_column, lit(1))
        own_block = array(pmod("check", n_blocks))
        all_blocks = sequence(lit(0), n_blocks - 1)
        return explode(when(is_own_side, own_block).otherwise(all_blocks))

    return (
        join_dimension(cell_rows, oversized_cells, _CELL_KEY_COLUMNS, "left")
        .withColumn("resident_block", explode_block_ids("n_resident_blocks", is_member))
        .withColumn("guest_block", explode_block_ids("n_guest_blocks", ~is_member))
    )


def _compare(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and component `root` of each linked vector, both local to this tile.

    A pair can be compared twice, with member and probe swapped. It then counts only where the probe's key is smaller.
    """
    is_member = tile["cells"].is_valid().to_numpy()
    members = np.flatnonzero(is_member)
    probes = np.flatnonzero(~is_member)
    keys, ids, n_copies, home_cells = (
        tile[name].to_numpy() for name in ("key", "id", "n_copies", "home")
    )
    points = normalize_rows(as_matrix(tile["embedding"]))
    cells = RaggedArray.from_lists(tile["cells"].combine_chunks())
    probe_mask = np.zeros(
        (len(tile), max(home_cells.max(), cells.values.max(initial=0)) + 1), bool
    )
    probe_mask[offsets_to_row_indices(cells.offsets), cells.values] = True

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    member_points = points[members].T
    for probe_chunk in np.array_split(
        probes, len(probes) * len(members) // PRODUCTS_PER_STEP + 1
    ):
        probe_idx, member_idx = np.nonzero(
            points[probe_chunk] @ member_points >= threshold
        )
        probe_idx = probe_chunk[probe_idx]
        member_idx = members[member_idx]
        should_count = (keys[probe_idx] < keys[member_idx]) | ~probe_mask[
            member_idx, home_cells[probe_idx]
        ]
        probe_idx = probe_idx[should_count]
        member_idx = member_idx[should_count]
        np.add.at(n_links, probe_idx, n_copies[member_idx])
        np.add.at(n_links, member_idx, n_copies[probe_idx])
        roots = union_components(roots, probe_idx, member_idx)

    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    link_counts = pa.table(
        {
            "key": keys,
            "check": tile["check"],
            "n_links": n_links,
            "id": ids,
            "root": min_ids[roots],
        }
    )
    return link_counts.filter(n_links > 0)


def _build_row_results(
    rows: DataFrame, distinct_vectors: DataFrame, link_counts: DataFrame
) -> DataFrame:
    link_totals = link_counts.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.sum("n_links").alias("n_links")
    )
    vector_results = (
        distinct_vectors.join(link_totals, _FINGERPRINT_COLUMNS, "left")
        .join(connected_components(link_counts), "id", "left")
        .select(
            *_FINGERPRINT_COLUMNS,
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
            coalesce("root", "id").alias("component_id"),
        )
    )
    compared_rows = rows.join(vector_results, _FINGERPRINT_COLUMNS).select(
        "vec_id", "n_links", "component_id"
    )
    skipped_rows = rows.filter(col("key").isNull()).select(
        "vec_id", lit(0).cast("bigint"), "vec_id"
    )
    return compared_rows.union(skipped_rows).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )
