-- uses: stage_file_lines
WITH sizes AS (
    SELECT left(file_name, -length('_insert_sizes.txt')) AS sample_id,
           CASE WHEN len(tokens) = 1 AND regexp_full_match(tokens[1], '[0-9]{1,9}')
                THEN nullif(tokens[1]::INT, 0) END AS size
    FROM stage_file_lines
    WHERE ends_with(file_name, '_insert_sizes.txt') AND len(tokens) > 0
)
SELECT sample_id, avg(size) AS insert_mean, median(size) AS insert_median, stddev_pop(size) AS insert_stddev,
       min(size) AS insert_min, max(size) AS insert_max,
       list(size ORDER BY size NULLS LAST)[count(size) // 4] AS insert_q25,
       list(size ORDER BY size NULLS LAST)[3 * count(size) // 4] AS insert_q75,
       count(size) AS n_fragments, count(*) - count(size) AS n_skipped
FROM sizes
GROUP BY sample_id
HAVING n_fragments > 0
