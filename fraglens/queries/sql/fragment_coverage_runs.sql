-- uses: fragments
WITH bases AS (
    SELECT sample_id, rname, base, count(*) AS depth
    FROM (SELECT sample_id, rname, unnest(range(pos, pos + tlen)) AS base FROM fragments)
    GROUP BY ALL
), runs AS (
    SELECT *, base - row_number() OVER (PARTITION BY sample_id, rname, depth ORDER BY base) AS run FROM bases
)
SELECT sample_id, rname, min(base) AS start_pos, max(base) + 1 AS end_pos, depth
FROM runs
GROUP BY sample_id, rname, depth, run
