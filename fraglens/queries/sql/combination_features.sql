-- uses: matrix_columns
WITH listed AS (
    SELECT combination_id, combination, unnest(feature_groups) AS feature_group,
           generate_subscripts(feature_groups, 1) AS group_no
    FROM feature_combinations
), entries AS (
    SELECT *, (row_number() OVER (PARTITION BY combination_id ORDER BY group_no, column_no))::INT AS feature_no
    FROM listed JOIN matrix_columns USING (feature_group)
), lists AS (
    SELECT combination_id, list(feature ORDER BY feature_no) AS features FROM entries GROUP BY combination_id
)
SELECT combination_id, feature_no, combination, feature_group, feature, len(features)::INT AS n_features,
       min(combination_id) OVER (PARTITION BY features) AS same_as_id
FROM entries JOIN lists USING (combination_id)
