SELECT run AS sample_id, * EXCLUDE (run), coalesce(disease_status = 'als', false)::INT AS label,
       count(*) OVER (PARTITION BY run) AS n_rows
FROM sample_sheet
WHERE run IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY run)
