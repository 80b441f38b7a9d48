-- uses: replicate_scores
WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY study_id, replicate_no ORDER BY round(best, 9) DESC))::INT AS place
    FROM replicate_scores
)
SELECT study_id, combination_id, count(*)::INT AS n_replicates, (count(*) FILTER (place = 1))::INT AS n_first,
       (count(*) FILTER (place <= 3))::INT AS n_top3, avg(place) AS mean_rank, min(place) AS best_rank,
       max(place) AS worst_rank
FROM ranked
GROUP BY ALL
