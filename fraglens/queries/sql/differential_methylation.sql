-- uses: region_level_observations as observations, t_tests
SELECT subject.region_id, subject.kind, n_als, n_ctrl, als_mean, ctrl_mean, t_stat, p_value, q_value FROM t_tests
