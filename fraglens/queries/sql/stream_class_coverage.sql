-- uses: position_bins, coverage_samples
WITH track AS (
    SELECT class_name, bin_no, sum(n)::BIGINT AS n
    FROM position_bins JOIN coverage_samples USING (sample_id)
    GROUP BY ALL
)
SELECT *, 100 * n / sum(n) OVER (PARTITION BY class_name) AS "percent" FROM track
