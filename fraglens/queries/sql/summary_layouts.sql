SELECT * FROM (VALUES
    (1, 'insert_size', '_insert_stats.txt', ['insert_mean', 'insert_median', 'insert_stddev', 'insert_min',
                                             'insert_max', 'insert_q25', 'insert_q75', 'n_fragments']),
    (2, 'methylation', '_methylation.txt', ['cpg_meth_rate', 'chg_meth_rate', 'chh_meth_rate', 'overall_meth_rate',
                                            'total_cpg', 'total_chg', 'total_chh', 'n_reads']),
    (5, 'positions', '_position_stats.txt', ['region1_count', 'region2_count', 'region3_count', 'total_fragments'])
) AS layouts(family_no, summary, ending, features)
