WITH texts AS (
    SELECT
        step_id, row_limit, column_name, data_type,
        {{parts/paired_text: column_name; column_names; column_values}} AS text
    FROM step_defs JOIN {{parts/usable_columns}} USING (step_id)
    WHERE step_mode = 'bounded'
)
SELECT
    step_id, unnest(generate_series(1, coalesce(row_limit, 1000))) AS row_no,
    column_name, data_type, text_value, long_value, double_value, boolean_value, time_value
FROM {{parts/typed_values: texts}}
