SELECT sequenced_at::DATE AS sequenced_on, sample_id, count(*) AS n_records,
       count(*) FILTER (flag & 2 <> 0) AS n_proper,
       count(*) FILTER (flag & 2 <> 0 AND tlen > 0) AS n_fragments,
       avg(tlen) FILTER (flag & 2 <> 0 AND tlen > 0) AS insert_mean
FROM alignments
GROUP BY ALL
