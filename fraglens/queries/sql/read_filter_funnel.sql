SELECT sample_id, count(*) AS n_records, count(*) FILTER (flag & 4 <> 0) AS n_unmapped,
       count(*) FILTER (proper) AS n_proper,
       count(*) FILTER (proper AND tlen > 0) AS n_fragments,
       count(*) FILTER (proper AND tlen < 0) AS n_right_mates,
       count(*) FILTER (proper AND tlen = 0) AS n_zero_length,
       count(*) FILTER (proper AND tlen <> 0 AND length(seq) < 4) AS n_short_seq,
       count(*) FILTER (proper AND [tag FOR tag IN tags IF starts_with(tag, 'XM:Z:')][1] IS NULL) AS n_without_calls,
       count(*) FILTER (proper AND tlen > 0 AND flag & (256 | 512 | 1024 | 2048) <> 0) AS n_flagged_fragments,
       n_proper / n_records AS proper_share
FROM (SELECT *, flag & 2 <> 0 AS proper FROM alignments)
GROUP BY sample_id
