-- uses: region_methylation, compared_samples
SELECT {'region_id': region_id, 'kind': kind} AS subject, class_name, meth_rate AS value
FROM region_methylation JOIN compared_samples USING (sample_id)
QUALIFY count(*) FILTER (class_name = 'als') OVER (PARTITION BY region_id) >= 2
    AND count(*) FILTER (class_name = 'ctrl') OVER (PARTITION BY region_id) >= 2
