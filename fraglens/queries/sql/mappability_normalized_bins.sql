-- uses: fragments
WITH grid AS (
    SELECT unnest((SELECT list(DISTINCT sample_id) FROM fragments)) AS sample_id, contig, bin_no,
           CASE WHEN isfinite(bin_length * mappability) AND bin_length * mappability > 0
                THEN bin_length * mappability END AS weight
    FROM genome_bins
), counts AS (
    SELECT grid.*, count(pos) AS n
    FROM grid LEFT JOIN fragments
        ON grid.sample_id = fragments.sample_id AND contig = rname AND bin_no = pos // 1000000
    GROUP BY ALL
)
SELECT sample_id, contig, bin_no, n,
       sum(n) FILTER (weight IS NOT NULL) OVER own * weight / sum(weight) OVER own AS expected_n,
       n / nullif(expected_n, 0) AS coverage_ratio
FROM counts
WINDOW own AS (PARTITION BY sample_id)
