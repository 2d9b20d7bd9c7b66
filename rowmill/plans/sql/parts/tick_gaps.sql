SELECT
    step_id,
    delay_ms,
    lag(ticked_at) OVER (PARTITION BY step_id ORDER BY ticked_at, tick_id) AS earlier,
    ticked_at AS later,
    epoch_us(later) - epoch_us(earlier) AS gap
FROM {{parts/read_ticks}} JOIN {{parts/ticking_steps}} USING (step_id)
QUALIFY earlier IS NOT NULL
