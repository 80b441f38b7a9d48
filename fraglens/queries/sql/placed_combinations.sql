-- uses: combination_leaderboard
SELECT *, (row_number() OVER (PARTITION BY study_id ORDER BY best_f1_mean DESC, combination_id))::INT AS place
FROM combination_leaderboard
