SELECT
    step_id,
    tick_no,
    {{parts/time_text: set_up_at + to_microseconds(tick_no * delay_ms * 1000)}} AS cur_time,
    lag(cur_time, 1, 'null') OVER (PARTITION BY step_id ORDER BY tick_no) AS prev_time,
    [cur_time, prev_time] || column_values AS row_values
FROM {{parts/ticking_steps}}, unnest(generate_series(0, 59999 // delay_ms)) AS ticks(tick_no)
