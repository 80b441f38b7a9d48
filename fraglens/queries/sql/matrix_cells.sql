SELECT sample_id, disease_status, CASE WHEN disease_status IN ('als', 'ctrl') THEN disease_status END AS class_name,
       feature, CASE WHEN isfinite(raw) THEN raw END AS value
FROM (SELECT sample_id, disease_status, COLUMNS(* EXCLUDE (sample_id, disease_status))::DOUBLE FROM cohort_features)
UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (sample_id, disease_status))))
