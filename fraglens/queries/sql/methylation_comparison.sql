-- uses: box_comparisons
SELECT * FROM box_comparisons WHERE feature IN ('cpg_meth_rate', 'chg_meth_rate', 'chh_meth_rate', 'overall_meth_rate')
