WITH compared AS (
    SELECT
        step_id,
        epoch_us(max(ticked_at) OVER by_arrival) - epoch_us(ticked_at) AS behind,
        lag(tick_id) OVER by_arrival IS DISTINCT FROM lag(tick_id) OVER by_time AS other_previous
    FROM {{parts/read_ticks}}
    WINDOW
        by_arrival AS (PARTITION BY step_id ORDER BY arrived_at, tick_id),
        by_time AS (PARTITION BY step_id ORDER BY ticked_at, tick_id)
)
SELECT
    step_id,
    count(*) AS n_ticks,
    count(*) FILTER (behind > 0) AS n_late,
    max(behind) AS max_behind_us,
    count(*) FILTER (other_previous) AS n_other_previous
FROM compared
GROUP BY step_id
