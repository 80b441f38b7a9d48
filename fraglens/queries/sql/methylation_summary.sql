-- uses: call_strings
SELECT sample_id,
       coalesce(sum(methylated_cpg) / nullif(sum(cpg), 0), 0) AS cpg_meth_rate,
       coalesce(sum(methylated_chg) / nullif(sum(chg), 0), 0) AS chg_meth_rate,
       coalesce(sum(methylated_chh) / nullif(sum(chh), 0), 0) AS chh_meth_rate,
       coalesce(sum(methylated_cpg + methylated_chg + methylated_chh) / nullif(sum(cpg + chg + chh), 0), 0)
           AS overall_meth_rate,
       coalesce(sum(cpg), 0)::BIGINT AS total_cpg, coalesce(sum(chg), 0)::BIGINT AS total_chg,
       coalesce(sum(chh), 0)::BIGINT AS total_chh, count(calls) AS n_reads
FROM (SELECT DISTINCT sample_id FROM alignments) LEFT JOIN call_strings USING (sample_id)
GROUP BY sample_id
