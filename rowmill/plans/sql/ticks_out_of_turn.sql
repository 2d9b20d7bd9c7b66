WITH counted AS (
    SELECT * FROM landed_ticks
    WHERE ticked_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY step_id, tick_id ORDER BY load_no, arrived_at, landing_id
    )
)
SELECT
    step_id,
    tick_id,
    load_no,
    {{parts/time_text: ticked_at}} AS cur_time,
    lag(cur_time, 1, 'null') OVER (PARTITION BY step_id ORDER BY load_no, arrived_at, tick_id)
        AS prev_time,
    EXISTS (
        FROM counted earlier
        WHERE earlier.step_id = tick.step_id
            AND earlier.load_no < tick.load_no
            AND earlier.arrived_at > tick.arrived_at
    ) AS out_of_turn
FROM counted tick
