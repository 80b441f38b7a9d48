-- uses: fragments, compared_samples
WITH shares AS (
    SELECT sample_id, {'rname': rname, 'bin_no': pos // 1000000} AS subject,
           count(*) / sum(count(*)) OVER (PARTITION BY sample_id) AS share
    FROM fragments JOIN compared_samples USING (sample_id)
    GROUP BY sample_id, subject
), grid AS (
    SELECT subject, unnest((SELECT list(DISTINCT sample_id) FROM shares)) AS sample_id
    FROM (SELECT DISTINCT subject FROM shares)
)
SELECT subject, class_name, coalesce(share, 0) AS value
FROM grid JOIN compared_samples USING (sample_id) LEFT JOIN shares USING (sample_id, subject)
