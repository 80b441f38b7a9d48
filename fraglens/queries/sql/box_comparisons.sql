-- uses: fenced_cells, feature_tests_adjusted
SELECT feature, class_name, count(*) AS n, q1, median, q3,
       least(q1, min(value) FILTER (direction IS NULL)) AS whisker_low,
       greatest(q3, max(value) FILTER (direction IS NULL)) AS whisker_high,
       count(direction) AS n_outliers, t_stat, p_value
FROM fenced_cells JOIN feature_tests_adjusted USING (feature)
GROUP BY feature, class_name, q1, median, q3, t_stat, p_value
