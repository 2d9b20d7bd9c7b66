WITH seen AS (
    SELECT
        poll_id,
        polls.step_id,
        polled_at,
        count(tick_id) AS n_visible,
        max((arrived_at, tick_id, ticked_at), 2) FILTER (tick_id IS NOT NULL) AS newest
    FROM polls
    LEFT JOIN {{parts/read_ticks}} AS ticks
        ON ticks.step_id = polls.step_id AND arrived_at <= polled_at
    GROUP BY ALL
)
SELECT
    poll_id,
    step_id,
    n_visible,
    n_visible - lag(n_visible, 1, 0) OVER (PARTITION BY step_id ORDER BY polled_at, poll_id)
        AS n_new,
    {{parts/time_text: newest[1][3]}} AS cur_time,
    if(n_visible = 1, 'null', {{parts/time_text: newest[2][3]}}) AS prev_time
FROM seen
