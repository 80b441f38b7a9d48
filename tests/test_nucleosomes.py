from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import median

from fraglens.operators.nucleosomes import call_nucleosomes
from fraglens.queries import genome
from fraglens.workspace import create_literal_df
from tests.support import alignments, assert_same_rows, make_record, collect_sorted_rows

DYADS = {"als": range(999_000, 1_001_000, 200), "ctrl": range(999_050, 1_001_000, 180)}


def make_centred_record(
    sample_id: str, midpoint: int, size: int = 166, **overrides
) -> dict:
    return make_record(
        sample_id=sample_id, pos=midpoint - size // 2, tlen=size, **overrides
    )


@pytest.fixture(scope="module")
def classes(spark):
    rows = [(f"{class_name}{i}", class_name) for class_name in DYADS for i in range(2)]
    return create_literal_df(spark, rows, "sample_id string, class_name string")


def test_phased_arrays_are_recovered_per_class(spark, classes):
    rng = Random(0)
    phased_reads = [
        make_centred_record(
            f"{class_name}{i % 2}",
            dyad + round(rng.gauss(0, 15)),
            rng.randint(140, 190),
        )
        for class_name, dyads in DYADS.items()
        for dyad in dyads
        for i in range(40)
    ]
    ignored_reads = [
        make_centred_record("unlisted", 5_000),
        make_centred_record("als0", 7_000, size=330),
        make_centred_record("als0", 9_000, flag=65),
    ] * 20
    calls_df = call_nucleosomes(
        alignments(
            spark, [*phased_reads, *ignored_reads, make_centred_record("als0", 11_000)]
        ),
        classes,
    )
    call_rows = collect_sorted_rows(
        calls_df, "class_name", "dyad_pos", "spacing", "has_neighbour"
    )
    for class_name, dyads in DYADS.items():
        class_calls = [row[1:] for row in call_rows if row[0] == class_name]
        assert [position for position, _, _ in class_calls] == pytest.approx(
            list(dyads), abs=12
        )
        assert class_calls[0][1:] == (None, False)
        assert all(
            abs(spacing - dyads.step) < 20 and has_neighbour
            for _, spacing, has_neighbour in class_calls[1:]
        )


def brute_force_dyad_calls(midpoints: list[int], bandwidth: int = 50) -> list[tuple]:
    counts = Counter(midpoints)

    def count_within(pos: int, radius: int) -> int:
        return sum(n for other, n in counts.items() if abs(other - pos) <= radius)

    def enrichment(pos: int) -> float:
        return (
            count_within(pos, bandwidth)
            / (2 * bandwidth + 1)
            / (count_within(pos, 500) / 1_001)
        )

    def find_local_maxima(candidates: list[int], radius: int) -> list[int]:
        def find_window_peak(pos: int) -> int:
            return max(
                (other for other in candidates if abs(other - pos) <= radius),
                key=weights.get,
            )

        return [pos for pos in candidates if pos == find_window_peak(pos)]

    weights = {
        pos: sum(
            n * max(bandwidth - abs(other - pos), 0) for other, n in counts.items()
        )
        for pos in counts
    }
    summits = find_local_maxima(sorted(counts), bandwidth)
    supported = [
        pos
        for pos in summits
        if count_within(pos, bandwidth) >= 3 and enrichment(pos) > 1
    ]
    return [
        (pos, count_within(pos, bandwidth), weights[pos] / bandwidth, enrichment(pos))
        for pos in find_local_maxima(supported, 146)
    ]


@pytest.mark.parametrize("tile_width", [300, 250_000])
def test_calls_match_brute_force_regardless_of_tile_width(spark, classes, tile_width):
    rng = Random(1)
    midpoints = [rng.randrange(1, 6_000) for _ in range(400)] + [3_000] * 200
    reads_df = alignments(
        spark, [make_centred_record("als0", midpoint) for midpoint in midpoints]
    )
    calls_df = call_nucleosomes(reads_df, classes, tile_width=tile_width)
    assert_same_rows(
        calls_df.select("dyad_pos", "n_fragments", "score", "enrichment"),
        brute_force_dyad_calls(midpoints),
    )


def test_panel_loci_have_typical_nucleosome_spacing(spark, data_root):
    calls_df = genome.panel_nucleosome_positions(
        spark, str(data_root / "sf0.1")
    ).filter("has_neighbour")
    median_spacings = dict(
        collect_sorted_rows(calls_df.groupBy("class_name").agg(median("spacing")))
    )
    assert median_spacings == pytest.approx({"als": 190, "ctrl": 190}, abs=15)
