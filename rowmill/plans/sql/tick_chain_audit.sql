WITH pairs AS (
    SELECT DISTINCT
        raw_id, step_id, emitted_at, cells[cur_time_field] AS cur, cells[prev_time_field] AS prev
    FROM raw_rows JOIN step_defs USING (step_id)
    WHERE step_mode = 'continuous'
),
links AS (
    SELECT
        *,
        CASE prev
            WHEN 'null' THEN 'start'
            WHEN lag(cur) OVER (PARTITION BY step_id ORDER BY emitted_at, raw_id) THEN 'linked'
            ELSE 'broken'
        END AS link
    FROM pairs
)
SELECT
    step_id,
    count(*) AS n_rows,
    count(*) FILTER (link = 'start') AS n_starts,
    count(*) FILTER (link = 'linked') AS n_linked,
    count(*) FILTER (link = 'broken') AS n_broken,
    first(raw_id ORDER BY emitted_at, raw_id) FILTER (link = 'broken') AS first_broken_id,
    n_starts = 1 AND n_broken = 0 AS intact
FROM links
GROUP BY step_id
