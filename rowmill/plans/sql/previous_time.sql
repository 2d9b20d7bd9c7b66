SELECT
    tick_id,
    step_id,
    {{parts/time_text: ticked_at}} AS cur_time,
    lag(cur_time, 1, 'null') OVER (PARTITION BY step_id ORDER BY ticked_at, tick_id) AS prev_time
FROM {{parts/read_ticks}}
