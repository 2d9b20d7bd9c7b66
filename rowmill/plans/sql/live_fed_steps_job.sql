SELECT
    step_id,
    place AS row_no,
    row_id,
    added_at,
    coalesce(row_values, column_values) AS row_values
FROM {{parts/numbered_added_rows}} JOIN step_defs USING (step_id)
WHERE step_mode = 'fed' AND step_id IN (SELECT step_id FROM {{parts/usable_columns}})
