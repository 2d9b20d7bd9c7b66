SELECT
    step_id,
    (place - 1) // 1200 + 1 AS batch_no,
    count(*) AS n_rows,
    arg_min(row_id, place) AS first_row_id,
    arg_max(row_id, place) AS last_row_id,
    arg_max(added_at, place) AS flushed_at
FROM {{parts/numbered_added_rows}}
GROUP BY step_id, batch_no
