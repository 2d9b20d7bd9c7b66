WITH runs AS (
    SELECT step_id, NULL AS rerun_id, NULL AS requested_at, column_values, row_limit FROM step_defs
    UNION ALL
    SELECT step_id, rerun_id, requested_at, column_values, row_limit FROM step_reruns
),
last_runs AS (
    SELECT * FROM runs
    WHERE step_id IN (SELECT step_id FROM step_defs WHERE step_mode = 'bounded')
    QUALIFY row_number() OVER (
        PARTITION BY step_id ORDER BY requested_at DESC NULLS LAST, rerun_id DESC
    ) = 1
)
SELECT
    step_id,
    unnest(generate_series(1, coalesce(row_limit, 1000))) AS row_no,
    rerun_id,
    column_values AS row_values
FROM last_runs
