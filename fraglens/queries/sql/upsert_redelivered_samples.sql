-- uses: sam_ingest
WITH final AS (
    SELECT sample_id, flag, tlen, tags FROM alignments ANTI JOIN sam_ingest USING (sample_id)
    UNION ALL
    SELECT sample_id, flag, tlen, tags FROM sam_ingest
), totals AS (
    SELECT sample_id, count(*) AS n_records,
           count(*) FILTER (flag & 2 <> 0 AND tlen > 0) AS n_fragments,
           avg(tlen) FILTER (flag & 2 <> 0 AND tlen > 0) AS insert_mean,
           string_agg(array_to_string([tag[6:] FOR tag IN tags IF starts_with(tag, 'XM:Z:')], ''), '')
               FILTER (flag & 2 <> 0) AS calls
    FROM final
    GROUP BY sample_id
), stored AS (
    SELECT sample_id, count(*) AS n FROM alignments GROUP BY ALL
)
SELECT sample_id,
       CASE WHEN n IS NULL THEN 'inserted'
            WHEN sample_id IN (SELECT sample_id FROM sam_ingest) THEN 'replaced'
            ELSE 'kept' END AS action,
       coalesce(n, 0) AS n_records_before, n_records, n_fragments, insert_mean,
       coalesce(len(regexp_extract_all(calls, 'Z')) / nullif(len(regexp_extract_all(calls, '[Zz]')), 0), 0)
           AS cpg_meth_rate
FROM totals LEFT JOIN stored USING (sample_id)
