"""Base composition of whole read sequences."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    explode,
    least,
    length,
    lit,
    substring,
    translate,
    try_divide,
    when,
)

from fraglens.functions.reads import is_proper_pair
from fraglens.functions.scalars import (
    CHUNK_LENGTH,
    explode_chunk_offsets,
    ratio_or_zero,
)
from fraglens.operators.motifs import (
    MOTIF_LENGTH,
    TOP_MOTIFS,
    extract_fragment_ends,
    top_motifs,
)
from fraglens.workspace import materialize

BASES = "ACGT"
DINUCLEOTIDES = tuple(first + second for first, second in product(BASES, repeat=2))

KMERS_PER_CHUNK = 4


def _count_kmers(
    reads: DataFrame, key: str, sequence: Column, k: int, pooled_from: int | None
) -> DataFrame:
    """Return partial counts `n` of overlapping k-mers per `key`, k-mer (`word`) and 0-based `read_offset`.

    Offsets are capped at `pooled_from`, if set. Sequences are split into overlapping chunks of four k-mers
    each. Chunks are pre-aggregated and only the distinct ones are exploded into k-mers, so the aggregation
    processes a quarter as many rows.
    """
    text = col("text")
    chunk = col("piece")
    position = col("at")

    def cap_offset(offset: Column) -> Column:
        return least(offset, lit(pooled_from))

    chunk_counts = (
        reads.select(key, sequence.alias("text"))
        .filter(length(text) >= k)
        .withColumn("skipped", explode_chunk_offsets(length(text) - (k - 1)))
        .withColumn("text", substring(text, col("skipped") + 1, CHUNK_LENGTH + k - 1))
        .withColumn(
            "at", explode(F.sequence(lit(0), length(text) - k, lit(KMERS_PER_CHUNK)))
        )
        .withColumn("start", cap_offset(col("skipped") + position))
        .groupBy(
            key,
            "start",
            substring(text, position + 1, k + KMERS_PER_CHUNK - 1).alias("piece"),
        )
        .agg(count("*").alias("n"))
    )
    return chunk_counts.withColumn(
        "at", explode(F.sequence(lit(0), length(chunk) - k))
    ).select(
        key,
        substring(chunk, position + 1, k).alias("word"),
        cap_offset(col("start") + position).alias("read_offset"),
        "n",
    )


def compute_motif_enrichment(alignments: DataFrame, k: int = MOTIF_LENGTH) -> DataFrame:
    """Compare each end motif's frequency per side with its background k-mer frequency in the same reads."""
    side_window = Window.partitionBy("side")
    return (
        _count_kmers(
            extract_fragment_ends(alignments, k), "side", col("seq"), k, pooled_from=1
        )
        .groupBy("side", col("word").alias("motif"))
        .agg(
            F.sum(when(col("read_offset") == 0, col("n"))).alias("n"),
            F.sum("n").alias("background_n"),
        )
        .withColumns(
            {
                "share": col("n") / F.sum("n").over(side_window),
                "background_share": col("background_n")
                / F.sum("background_n").over(side_window),
            }
        )
        .filter(col("n") > 0)
        .withColumn("enrichment", col("share") / col("background_share"))
    )


def compute_motif_position_profile(
    alignments: DataFrame, k: int = MOTIF_LENGTH, top_n: int = TOP_MOTIFS
) -> DataFrame:
    """Count the most frequent end motifs at each read offset, with their share of all k-mers at that offset.

    Nuclease cleavage preference appears as a peak at offset 0, while base composition alone gives a flat profile.
    """
    join_keys = ["side", "motif"]
    counts = materialize(
        _count_kmers(
            extract_fragment_ends(alignments, k),
            "side",
            col("seq"),
            k,
            pooled_from=None,
        )
        .groupBy("side", col("word").alias("motif"), "read_offset")
        .agg(F.sum("n").alias("n"))
    )
    # Safe to broadcast: at most 2 * `top_n` rows.
    top_end_motifs = top_motifs(counts.filter(col("read_offset") == 0), top_n).select(
        *join_keys, "motif_rank"
    )
    return (
        counts.withColumn(
            "share",
            col("n") / F.sum("n").over(Window.partitionBy("side", "read_offset")),
        )
        .join(broadcast(top_end_motifs), join_keys)
        .select(*join_keys, "motif_rank", "read_offset", "n", "share")
    )


def dinucleotide_composition(alignments: DataFrame) -> DataFrame:
    """Compute each sample's 16 dinucleotide frequencies and GC content, ignoring case and pairs that contain N."""
    # Pad with N so that the last base also starts a k-mer, making the first characters cover every base.
    kmers = _count_kmers(
        alignments.filter(is_proper_pair()),
        "sample_id",
        concat("seq", lit("N")),
        2,
        pooled_from=0,
    )
    kmer = col("word")
    base = substring("word", 1, 1)

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    per_sample = (
        kmers.withColumn("word", translate(kmer, BASES.lower(), BASES))
        .groupBy("sample_id")
        .agg(
            try_divide(
                count_where(base.isin("C", "G")), count_where(base.isin(*BASES))
            ).alias("gc_share"),
            count_where(kmer.isin(*DINUCLEOTIDES)).alias("total"),
            *(count_where(kmer == pair).alias(pair) for pair in DINUCLEOTIDES),
        )
        .filter(col("gc_share").isNotNull())
    )
    return per_sample.unpivot(
        ["sample_id", "gc_share", "total"], list(DINUCLEOTIDES), "dinucleotide", "n"
    ).select(
        "sample_id",
        "dinucleotide",
        "n",
        ratio_or_zero("n", "total").alias("frequency"),
        "gc_share",
    )
