-- uses: fenced_cells
SELECT sample_id, feature, class_name, direction, value, fence_low, fence_high
FROM fenced_cells
WHERE direction IS NOT NULL
