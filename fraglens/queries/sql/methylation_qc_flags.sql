-- uses: call_strings, sheet_entries
WITH rates AS (
    SELECT sample_id, sum(methylated_cpg) / nullif(sum(cpg), 0) AS cpg_meth_rate,
           sum(methylated_chh) / nullif(sum(chh), 0) AS chh_meth_rate, count(calls) = 0 AS no_calls
    FROM (SELECT DISTINCT sample_id FROM alignments) LEFT JOIN call_strings USING (sample_id)
    GROUP BY sample_id
)
SELECT sample_id, site, tissue, cpg_meth_rate, chh_meth_rate, no_calls,
       coalesce(cpg_meth_rate < 0.4, false) AS low_cpg, coalesce(chh_meth_rate > 0.1, false) AS high_chh
FROM rates LEFT JOIN sheet_entries USING (sample_id)
WHERE no_calls OR low_cpg OR high_chh
