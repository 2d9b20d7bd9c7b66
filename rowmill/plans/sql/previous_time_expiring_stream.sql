SELECT
    tick_id,
    step_id,
    {{parts/time_text: ticked_at}} AS cur_time,
    if(lag(arrived_at) OVER step >= arrived_at - INTERVAL 1 HOUR, lag(cur_time) OVER step, 'null')
        AS prev_time
FROM {{parts/read_ticks}}
WINDOW step AS (PARTITION BY step_id ORDER BY arrived_at, tick_id)
