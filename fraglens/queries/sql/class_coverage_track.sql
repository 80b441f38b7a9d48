-- uses: bin_file_counts, coverage_samples
WITH counts AS (
    SELECT * FROM bin_file_counts JOIN coverage_samples USING (sample_id)
), grid AS (
    SELECT unnest(['als', 'ctrl']) AS class_name, bin_no
    FROM (SELECT unnest(range(max(bin_no) + 1)) AS bin_no FROM counts)
), track AS (
    SELECT class_name, bin_no, coalesce(sum(n), 0)::BIGINT AS n
    FROM grid LEFT JOIN counts USING (class_name, bin_no)
    GROUP BY ALL
)
SELECT *, 100 * n / nullif(sum(n) OVER (PARTITION BY class_name), 0) AS "percent" FROM track
