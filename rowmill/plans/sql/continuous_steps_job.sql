WITH tick_rows AS (
    SELECT
        tick_id,
        step_id,
        {{parts/step_names}} AS names,
        [cur_time, prev_time] || column_values AS row
    FROM {{previous_time_stream}} JOIN step_defs USING (step_id)
    WHERE step_mode = 'continuous'
),
texts AS (
    SELECT
        tick_id, step_id, position, column_name, data_type,
        {{parts/paired_text: column_name; names; tick_rows.row}} AS text
    FROM tick_rows JOIN {{parts/usable_columns}} USING (step_id)
)
SELECT
    tick_id, step_id, position, column_name, data_type,
    text_value, long_value, double_value, boolean_value, time_value
FROM {{parts/typed_values: texts}}
