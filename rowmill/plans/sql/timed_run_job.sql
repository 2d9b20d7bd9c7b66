WITH last_ticks AS (
    SELECT * FROM {{ticks_for_steps}}
    QUALIFY tick_no = max(tick_no) OVER (PARTITION BY step_id)
),
steps AS (
    SELECT *, step_id NOT IN (SELECT step_id FROM {{parts/usable_columns}}) AS refused
    FROM step_defs
    WHERE step_mode IN ('bounded', 'continuous')
)
SELECT
    step_id,
    step_mode,
    refused,
    CASE
        WHEN refused THEN 0
        WHEN step_mode = 'bounded' THEN greatest(coalesce(row_limit, 1000), 0)
        ELSE coalesce(tick_no + 1, 0)
    END AS n_rows,
    if(refused, NULL, cur_time) AS last_cur_time,
    if(refused, NULL, prev_time) AS last_prev_time
FROM steps LEFT JOIN last_ticks USING (step_id)
