SELECT
    step_id,
    {{parts/window_start: added_at; 5}} AS window_start,
    window_start + INTERVAL 5 SECONDS AS window_end,
    count(*) AS n_rows
FROM added_rows
GROUP BY step_id, window_start
