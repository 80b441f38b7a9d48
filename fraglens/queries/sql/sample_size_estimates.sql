-- uses: feature_observations as observations, t_tests
SELECT subject AS feature, n_als, n_ctrl,
       CASE WHEN abs(als_mean - ctrl_mean) / pooled_sd < 1e-9 THEN 0
            ELSE (als_mean - ctrl_mean) / pooled_sd END AS effect_size,
       2 * pow((1.959964 + 0.841621) / nullif(effect_size, 0), 2) AS needed_per_class,
       coalesce(n_als >= needed_per_class AND n_ctrl >= needed_per_class, false) AS enough
FROM t_tests
