WITH ticks AS (
    SELECT
        step_id,
        run_no,
        unnest(range(
            epoch_us(started_at),
            epoch_us(coalesce(stopped_at, started_at + INTERVAL 60 SECONDS)),
            least(delay_ms, 1_000_000_000_000_000) * 1000
        )) AS micros
    FROM {{run_intervals}} JOIN {{parts/ticking_steps}} USING (step_id)
)
SELECT
    step_id,
    row_number() OVER step - 1 AS tick_no,
    run_no,
    {{parts/time_text: make_timestamp(micros)}} AS cur_time,
    lag(cur_time, 1, 'null') OVER step AS prev_time
FROM ticks
WINDOW step AS (PARTITION BY step_id ORDER BY run_no, micros)
