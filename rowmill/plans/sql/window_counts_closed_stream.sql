WITH counted AS (
    SELECT *, {{parts/window_start: ticked_at; 5}} AS window_start
    FROM clock_ticks
    WHERE ticked_at <= arrived_at AND ticked_at > arrived_at - INTERVAL 1 HOUR
)
SELECT step_id, window_start, window_start + INTERVAL 5 SECONDS AS window_end, count(*) AS n_rows
FROM counted
WHERE window_end <= (SELECT max(ticked_at) FROM counted) - INTERVAL 1 HOUR
GROUP BY step_id, window_start
