-- uses: window_share_observations as observations, t_tests
SELECT subject.rname, subject.bin_no, n_als, n_ctrl, als_mean, ctrl_mean, t_stat, p_value FROM t_tests
