"""Genomic interval joins, implemented as equi-joins on fixed-width genome tiles.

Regions have `contig`, `start_pos` (inclusive) and `end_pos` (exclusive). They may be overlapping, nested or
duplicated. Each row is only compared with regions that share a tile with it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, sequence

from fraglens.functions.reads import position_bin
from fraglens.operators.joins import join_dimension

TILE_WIDTH = 8_192


def join_positions(df: DataFrame, position: Column, regions: DataFrame) -> DataFrame:
    """Join each row to every region on its `rname` that contains `position`."""
    tiled_df = df.withColumn("_tile", position_bin(position, TILE_WIDTH))
    in_region = (position >= col("start_pos")) & (position < col("end_pos"))
    return _join_tiles(tiled_df, regions).filter(in_region).drop("_tile")


def join_overlapping_intervals(
    df: DataFrame, start: Column, end: Column, regions: DataFrame
) -> DataFrame:
    """Join each row once to every region on its `rname` that overlaps its non-empty interval [start, end)."""
    tiled_df = df.withColumn("_tile", _tiles(start, end))
    overlap_start = greatest(start, col("start_pos"))
    has_overlap = overlap_start < least(end, col("end_pos"))
    # A row and a region match in every tile they share, so deduplicate by keeping only the first.
    is_first_shared_tile = col("_tile") == position_bin(overlap_start, TILE_WIDTH)
    return (
        _join_tiles(tiled_df, regions)
        .filter(has_overlap & is_first_shared_tile)
        .drop("_tile")
    )


def _join_tiles(tiled_df: DataFrame, regions: DataFrame) -> DataFrame:
    start, end = col("start_pos"), col("end_pos")
    region_tiles = (
        regions.filter(start < end)
        .withColumnRenamed("contig", "rname")
        .withColumn("_tile", _tiles(start, end))
    )
    return join_dimension(tiled_df, region_tiles, ["rname", "_tile"])


def _tiles(start: Column, end: Column) -> Column:
    return explode(
        sequence(position_bin(start, TILE_WIDTH), position_bin(end - 1, TILE_WIDTH))
    )
