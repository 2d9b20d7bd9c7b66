SELECT stream_name, step_id, count(*) AS n_rows, max(came_at) AS last_time
FROM (
    SELECT 'added_rows' AS stream_name, step_id, added_at AS came_at FROM added_rows
    UNION ALL
    SELECT 'raw_rows', step_id, emitted_at FROM raw_rows
    UNION ALL
    SELECT 'clock_ticks', step_id, arrived_at FROM clock_ticks
)
GROUP BY stream_name, step_id
