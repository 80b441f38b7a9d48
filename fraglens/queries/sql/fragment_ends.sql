SELECT *, CASE WHEN tlen > 0 THEN 'start' ELSE 'end' END AS side
FROM alignments
WHERE flag & 2 <> 0 AND tlen <> 0
