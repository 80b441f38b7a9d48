-- uses: insert_size_histogram, compared_samples
WITH labelled AS (
    SELECT * FROM insert_size_histogram JOIN compared_samples USING (sample_id)
), totals AS (
    SELECT class_name, sum(n) AS total, count(DISTINCT sample_id) AS n_samples FROM labelled GROUP BY ALL
), pooled AS (
    SELECT class_name, insert_size, sum(n)::BIGINT AS n, sum(share) AS shares FROM labelled GROUP BY ALL
)
SELECT class_name, insert_size, n, n / total AS pooled_share,
       sum(n) OVER (PARTITION BY class_name ORDER BY insert_size) / total AS cumulative_share,
       shares / n_samples AS mean_sample_share
FROM pooled JOIN totals USING (class_name)
