-- uses: collect_stage_summaries, motif_file_counts, bin_file_counts
WITH summaries AS (
    SELECT sample_id, max(value) FILTER (feature = 'n_fragments') AS n_fragments,
           max(value) FILTER (feature = 'n_reads') AS n_reads,
           max(value) FILTER (feature = 'total_fragments') AS total_fragments,
           sum(value) FILTER (starts_with(feature, 'region')) AS region_sum
    FROM collect_stage_summaries
    GROUP BY ALL
), sides AS (
    SELECT sample_id, (sum(n) FILTER (side = 'start'))::BIGINT AS start_sum,
           (sum(n) FILTER (side = 'end'))::BIGINT AS end_sum
    FROM motif_file_counts
    GROUP BY ALL
), bins AS (
    SELECT sample_id, sum(n)::BIGINT AS bin_sum FROM bin_file_counts GROUP BY ALL
), joined AS (
    SELECT *, [n_fragments, n_reads / 2, total_fragments, region_sum, start_sum, end_sum, bin_sum] AS totals
    FROM summaries FULL JOIN sides USING (sample_id) FULL JOIN bins USING (sample_id)
)
SELECT * EXCLUDE (totals), list_max(totals) - list_min(totals) AS spread, list_count(totals) = 7 AS complete,
       spread = 0 AS consistent
FROM joined
