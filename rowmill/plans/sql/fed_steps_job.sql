WITH texts AS (
    SELECT
        row_id, step_id, column_name, data_type,
        {{parts/paired_text: column_name; column_names; coalesce(row_values, column_values)}}
            AS text
    FROM added_rows JOIN step_defs USING (step_id) JOIN {{parts/usable_columns}} USING (step_id)
    WHERE step_mode = 'fed'
)
SELECT
    row_id, step_id, column_name, data_type,
    text_value, long_value, double_value, boolean_value, time_value
FROM {{parts/typed_values: texts}}
