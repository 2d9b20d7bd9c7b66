WITH texts AS (
    SELECT raw_id, step_id, column_name, data_type, cells[column_name] AS text
    FROM raw_rows JOIN {{declared_schemas}} USING (step_id)
)
SELECT
    raw_id, step_id, column_name, data_type,
    text_value, long_value, double_value, boolean_value, time_value
FROM {{parts/typed_values: texts}}
