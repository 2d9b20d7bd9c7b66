-- The starts between two stops make up one run, which the later stop closes.
WITH commands AS (
    SELECT
        *,
        count(*) FILTER (command = 'stop') OVER (
            PARTITION BY step_id ORDER BY issued_at, command_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS n_stops_before
    FROM (SELECT DISTINCT * FROM step_commands)
)
SELECT
    step_id,
    row_number() OVER (PARTITION BY step_id ORDER BY n_stops_before) AS run_no,
    min(issued_at) FILTER (command = 'start') AS started_at,
    min(issued_at) FILTER (command = 'stop') AS stopped_at,
    count(*) FILTER (command = 'start') - 1 AS n_extra_starts
FROM commands
GROUP BY step_id, n_stops_before
HAVING started_at IS NOT NULL
