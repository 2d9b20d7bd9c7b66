SELECT
    step_id,
    count(*) AS n_rows,
    count(*) FILTER (row_values IS NULL) AS n_default,
    min(added_at) AS first_added_at,
    max(added_at) AS last_added_at
FROM added_rows
GROUP BY step_id
