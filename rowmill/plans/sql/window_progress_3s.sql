SELECT
    step_id,
    {{parts/window_start: ticked_at; 5}} AS window_start,
    {{parts/window_start: arrived_at; 3}} + INTERVAL 3 SECONDS AS refreshed_at,
    count(*) AS n_new,
    sum(n_new) OVER (PARTITION BY step_id, window_start ORDER BY refreshed_at)::BIGINT AS n_so_far
FROM clock_ticks
WHERE ticked_at IS NOT NULL
GROUP BY step_id, window_start, refreshed_at
