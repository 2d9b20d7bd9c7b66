SELECT
    raw_id,
    step_id,
    {{parts/parsed_time: cells[cur_time_field]}} AS cur_at,
    {{parts/parsed_time: cells[prev_time_field]}} AS prev_at,
    epoch_ms(cur_at) - epoch_ms(prev_at) AS elapsed_ms
FROM raw_rows JOIN step_defs USING (step_id)
WHERE step_mode = 'continuous'
