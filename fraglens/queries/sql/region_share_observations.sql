-- uses: collect_stage_summaries, compared_samples
SELECT part.feature[7]::INT AS subject, class_name, part.value / whole.value AS value
FROM collect_stage_summaries AS part
JOIN collect_stage_summaries AS whole USING (sample_id)
JOIN compared_samples USING (sample_id)
WHERE starts_with(part.feature, 'region') AND whole.feature = 'total_fragments' AND whole.value > 0
UNION ALL
SELECT unnest([1, 2, 3]), NULL, NULL
