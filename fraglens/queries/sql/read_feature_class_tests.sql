-- uses: read_feature_observations as observations, t_tests
SELECT subject AS feature, n_als, n_ctrl, als_mean, ctrl_mean, t_stat, p_value FROM t_tests
