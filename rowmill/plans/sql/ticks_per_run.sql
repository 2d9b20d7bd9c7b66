WITH runs AS (
    SELECT *, lead(started_at) OVER (PARTITION BY step_id ORDER BY run_no) AS next_start
    FROM {{run_intervals}} JOIN step_defs USING (step_id)
    WHERE step_mode = 'continuous'
)
SELECT
    step_id,
    run_no,
    count(*) FILTER (ticked_at >= started_at AND (ticked_at < stopped_at) IS NOT false) AS n_ticks,
    CASE WHEN delay_ms > 0 THEN
        ceil((epoch_us(stopped_at) - epoch_us(started_at)) / (delay_ms * 1e3))::BIGINT
    END AS expected_ticks,
    count(*) FILTER (ticked_at >= stopped_at AND (ticked_at < next_start) IS NOT false)
        AS n_after_stop
FROM runs LEFT JOIN {{parts/read_ticks}} USING (step_id)
GROUP BY step_id, run_no, delay_ms, started_at, stopped_at
