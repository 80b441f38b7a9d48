-- uses: compared_samples, coverage_samples
WITH classes AS (
    SELECT unnest(['modelling', 'comparison', 'coverage']) AS label_rule,
           unnest([coalesce(compared.class_name, 'ctrl'), compared.class_name, covered.class_name]) AS class_name
    FROM (SELECT DISTINCT sample_id FROM alignments)
    LEFT JOIN compared_samples AS compared USING (sample_id)
    LEFT JOIN coverage_samples AS covered USING (sample_id)
)
SELECT label_rule, count(*) FILTER (class_name = 'als') AS n_als, count(*) FILTER (class_name = 'ctrl') AS n_ctrl,
       count(*) FILTER (class_name IS NULL) AS n_dropped
FROM classes
GROUP BY label_rule
