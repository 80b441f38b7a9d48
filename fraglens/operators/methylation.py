"""Cytosine methylation metrics from the per-base call strings that bisulfite aligners write to the XM tag."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    substr,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from fraglens.functions.cigar import aligned_blocks
from fraglens.functions.reads import position_bin, is_proper_pair, tag_value
from fraglens.functions.scalars import (
    CHUNK_LENGTH,
    explode_chunk_offsets,
    ratio_or_zero,
)
from fraglens.operators.insert_sizes import summarize_sizes
from fraglens.operators.intervals import join_positions
from fraglens.operators.joins import join_dimension
from fraglens.workspace import materialize

CALLS_TAG = "XM:Z:"
READ_CONVERSION_TAG = "XR:Z:"
GENOME_CONVERSION_TAG = "XG:Z:"

# Call letter for each cytosine context: uppercase if methylated, lowercase if unmethylated.
CONTEXT_LETTERS = {"cpg": "Z", "chg": "X", "chh": "H"}
CALL_TOTALS = (
    "n_reads",
    *(
        f"{prefix}_{context}"
        for context in CONTEXT_LETTERS
        for prefix in ("methylated", "total")
    ),
)

# QC thresholds: a low CpG rate suggests a degraded sample, and a high CHH rate incomplete bisulfite conversion.
MIN_CPG_RATE = 0.4
MAX_CHH_RATE = 0.1

# Lower bound on a bin's expected count, as a fraction of the sample's mean count.
MIN_EXPECTED_FRACTION = 0.05

REGULATORY_KINDS = ("cpg_island", "promoter", "enhancer")


def extract_call_strings(alignments: DataFrame) -> DataFrame:
    """Return one row per XM tag of each properly paired record, with the tag value added as `calls`."""
    exploded = alignments.filter(is_proper_pair()).withColumn("tag", explode("tags"))
    return exploded.filter(col("tag").startswith(CALLS_TAG)).withColumn(
        "calls", _strip_calls_tag_prefix()
    )


def explode_records_with_calls(alignments: DataFrame) -> DataFrame:
    """Explode call strings like `extract_call_strings`, flagging exactly one row per record as `is_record`.

    Rows with null `calls` are added where needed, so a single scan can count both calls and records, including
    records without calls.
    """
    has_calls = is_proper_pair() & col("tag").startswith(CALLS_TAG)
    is_record = zeroifnull("tag_no") == 0
    return (
        alignments.select("*", posexplode_outer("tags").alias("tag_no", "tag"))
        .filter(is_record | has_calls)
        .withColumns(
            {
                "is_record": is_record,
                "calls": when(has_calls, _strip_calls_tag_prefix()),
            }
        )
    )


def _strip_calls_tag_prefix() -> Column:
    return substr("tag", lit(len(CALLS_TAG) + 1))


def _count_occurrences(letter: str, col_name: str = "calls") -> Column:
    return octet_length(col_name) - octet_length(replace(col_name, lit(letter)))


def call_total_aggs() -> list[Column]:
    """Return aggregate expressions for `methylated_<context>`, `total_<context>` and `n_reads` (call string count)."""
    aggs = [count("calls").alias("n_reads")]
    for context, letter in CONTEXT_LETTERS.items():
        methylated, unmethylated = (
            zeroifnull(F.sum(_count_occurrences(char)))
            for char in (letter, letter.lower())
        )
        aggs += [
            methylated.alias(f"methylated_{context}"),
            (methylated + unmethylated).alias(f"total_{context}"),
        ]
    return aggs


def methylation_feature_columns() -> list[Column]:
    """Return the eight methylation feature columns, derived from the output of `call_total_aggs`."""
    methylated = {context: col(f"methylated_{context}") for context in CONTEXT_LETTERS}
    totals = {context: col(f"total_{context}") for context in CONTEXT_LETTERS}
    return [
        *(
            ratio_or_zero(methylated[context], totals[context]).alias(
                f"{context}_meth_rate"
            )
            for context in totals
        ),
        ratio_or_zero(
            reduce(add, methylated.values()), reduce(add, totals.values())
        ).alias("overall_meth_rate"),
        *totals.values(),
        col("n_reads"),
    ]


def summarize_methylation(alignments: DataFrame) -> DataFrame:
    """Compute the eight methylation features per sample (all 0 if it has no calls). Supports streaming input."""
    totals = (
        explode_records_with_calls(alignments)
        .groupBy("sample_id")
        .agg(*call_total_aggs())
    )
    return totals.select("sample_id", *methylation_feature_columns())


def summarize_methylation_by_strand(alignments: DataFrame) -> DataFrame:
    """Compute methylation features per sample, read conversion and genome conversion ('none' if untagged)."""
    conversions = {
        "read_conversion": coalesce(tag_value(READ_CONVERSION_TAG), lit("none")),
        "genome_conversion": coalesce(tag_value(GENOME_CONVERSION_TAG), lit("none")),
    }
    keys = ["sample_id", *conversions]
    calls = extract_call_strings(alignments.withColumns(conversions))
    return (
        calls.groupBy(*keys)
        .agg(*call_total_aggs())
        .select(*keys, *methylation_feature_columns())
    )


def flag_qc_failures(summary: DataFrame, labels: DataFrame) -> DataFrame:
    """Return samples with no calls, low CpG methylation or high CHH methylation, along with their site and tissue."""
    cpg_rate, chh_rate = (
        when(col(f"total_{ctx}") > 0, col(f"{ctx}_meth_rate")) for ctx in ("cpg", "chh")
    )
    return (
        summary.join(labels.select("sample_id", "site", "tissue"), "sample_id", "left")
        .select(
            "sample_id",
            "site",
            "tissue",
            cpg_rate.alias("cpg_meth_rate"),
            chh_rate.alias("chh_meth_rate"),
            (col("n_reads") == 0).alias("no_calls"),
            coalesce(cpg_rate < MIN_CPG_RATE, lit(False)).alias("low_cpg"),
            coalesce(chh_rate > MAX_CHH_RATE, lit(False)).alias("high_chh"),
        )
        .filter("no_calls OR low_cpg OR high_chh")
    )


def compute_window_profiles(alignments: DataFrame) -> DataFrame:
    """Compute insert-size and CpG methylation statistics per sample and 1 Mb bin in a single scan."""
    keys = ["sample_id", "rname", "bin_no"]
    insert_size = when(col("is_record") & (col("tlen") > 0), col("tlen"))
    counts = (
        explode_records_with_calls(alignments.filter(is_proper_pair()))
        .withColumns({"bin_no": position_bin("pos"), "insert_size": insert_size})
        .groupBy(*keys, "insert_size")
        .agg(count("insert_size").alias("n"), *call_total_aggs())
    )
    return summarize_sizes(counts, keys, totals=["methylated_cpg", "total_cpg"]).select(
        *keys,
        "n_fragments",
        "insert_mean",
        "insert_median",
        "total_cpg",
        ratio_or_zero("methylated_cpg", "total_cpg").alias("cpg_meth_rate"),
    )


def normalize_by_cpg_density(alignments: DataFrame) -> DataFrame:
    """Normalize fragment start counts `n` per sample and 1 Mb bin by the `expected_n` predicted from CpG density.

    Each sample has a row for every bin the cohort covers on that sample's contigs, including empty bins. Density
    is the cohort's CpG calls per 1,000 called bases; bins without called bases have null density and are fitted
    at the contig mean. Expected counts come from a least-squares fit per sample and contig, clipped below at a
    small fraction of the mean count and rescaled to the observed total. `coverage_ratio` is the corrected signal,
    and equals 1 where density fully explains the coverage.
    """
    keys = ["rname", "bin_no"]
    letter = CONTEXT_LETTERS["cpg"]
    counts = materialize(
        explode_records_with_calls(alignments.filter(is_proper_pair()))
        .groupBy("sample_id", "rname", position_bin("pos").alias("bin_no"))
        .agg(
            count_if(col("is_record") & (col("tlen") > 0)).alias("n"),
            F.sum(
                _count_occurrences(letter) + _count_occurrences(letter.lower())
            ).alias("n_cpg"),
            F.sum(length("calls")).alias("n_bases"),
        )
    )
    density = col("cpg_per_kb")
    contig_window = Window.partitionBy("rname")
    centered_density = col("excess")
    has_variance = F.min(density).over(contig_window) < F.max(density).over(
        contig_window
    )
    bin_densities = materialize(
        counts.groupBy(*keys)
        .agg(try_divide(1_000 * F.sum("n_cpg"), F.sum("n_bases")).alias("cpg_per_kb"))
        .withColumn(
            "excess",
            zeroifnull(when(has_variance, density - avg(density).over(contig_window))),
        )
    )
    covered_contigs = (
        counts.filter(col("n") > 0).select("sample_id", "rname").distinct()
    )
    fit_window = Window.partitionBy("sample_id", "rname")
    n = col("n")
    slope = ratio_or_zero(
        F.sum(n * centered_density).over(fit_window),
        F.sum(centered_density * centered_density).over(fit_window),
    )
    fitted = greatest(
        avg(n).over(fit_window) + slope * centered_density,
        MIN_EXPECTED_FRACTION * avg(n).over(fit_window),
    )
    expected = col("line") * F.sum(n).over(fit_window) / F.sum("line").over(fit_window)
    return (
        join_dimension(covered_contigs, bin_densities, ["rname"])
        .join(counts, ["sample_id", *keys], "left")
        .fillna(0, "n")
        .withColumn("line", fitted)
        .select("sample_id", *keys, n, density, expected.alias("expected_n"))
        .withColumn("coverage_ratio", n / col("expected_n"))
    )


def extract_cpg_calls(alignments: DataFrame) -> DataFrame:
    """Return one row per CpG call, with `sample_id`, `rname`, `site_pos` and a `methylated` flag.

    Calls on inserted or clipped bases have no reference position and are skipped, as are call strings that don't
    match their CIGAR. Only calls are exploded into rows, not the bases between them.
    """
    letter = CONTEXT_LETTERS["cpg"]
    calls = col("calls")
    chunk_offset = col("skipped")
    chunk_length = least(col("length") - chunk_offset, lit(CHUNK_LENGTH))
    chunks = (
        extract_call_strings(alignments)
        .filter(calls.contains(letter) | calls.contains(letter.lower()))
        .select(
            "sample_id",
            "rname",
            "pos",
            calls,
            inline(aligned_blocks(col("cigar"), length(calls))),
        )
        .withColumn("skipped", explode_chunk_offsets(col("length")))
        .withColumn(
            "calls",
            substring(calls, col("read_offset") + chunk_offset + 1, chunk_length),
        )
        .withColumn("sites", replace(calls, lit(letter.lower()), lit(letter)))
    )
    n_sites = _count_occurrences(letter, "sites")
    return (
        chunks.withColumn(
            "site_no", explode(when(n_sites > 0, sequence(lit(1), n_sites)))
        )
        .withColumn(
            "offset",
            length(call_function("substring_index", "sites", lit(letter), "site_no")),
        )
        .select(
            "sample_id",
            "rname",
            (col("pos") + col("genome_offset") + chunk_offset + col("offset")).alias(
                "site_pos"
            ),
            (substring(calls, col("offset") + 1, 1) == letter).alias("methylated"),
        )
    )


def compute_site_methylation(calls: DataFrame) -> DataFrame:
    """Compute the cohort's methylation rate at each position with a CpG call."""
    methylated = col("methylated")
    return calls.groupBy("rname", "site_pos").agg(
        count_if(methylated).alias("n_methylated"),
        count_if(~methylated).alias("n_unmethylated"),
        count_distinct("sample_id").alias("n_samples"),
        (count_if(methylated) / count("*")).alias("meth_rate"),
    )


def compute_region_methylation(calls: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute each sample's methylation rate in every CpG island, promoter and enhancer where it has a call."""
    regulatory_regions = regions.filter(col("kind").isin(*REGULATORY_KINDS))
    return (
        join_positions(calls, col("site_pos"), regulatory_regions)
        .groupBy("sample_id", "region_id", "kind")
        .agg(
            count("*").alias("total_cpg"),
            count_if("methylated").alias("n_methylated"),
            count_distinct("site_pos").alias("n_sites"),
        )
        .withColumn("meth_rate", col("n_methylated") / col("total_cpg"))
    )
