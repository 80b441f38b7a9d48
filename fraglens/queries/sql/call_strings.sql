SELECT *, tag[6:] AS calls,
       len(regexp_extract_all(calls, 'Z')) AS methylated_cpg, len(regexp_extract_all(calls, '[Zz]')) AS cpg,
       len(regexp_extract_all(calls, 'X')) AS methylated_chg, len(regexp_extract_all(calls, '[Xx]')) AS chg,
       len(regexp_extract_all(calls, 'H')) AS methylated_chh, len(regexp_extract_all(calls, '[Hh]')) AS chh
FROM (SELECT *, unnest(tags) AS tag FROM alignments WHERE flag & 2 <> 0)
WHERE starts_with(tag, 'XM:Z:')
