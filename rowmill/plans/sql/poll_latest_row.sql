WITH last_per_moment AS (
    SELECT * FROM raw_rows
    QUALIFY row_number() OVER (PARTITION BY step_id, emitted_at ORDER BY raw_id DESC) = 1
)
SELECT
    poll_id,
    polls.step_id,
    raw_id,
    if(raw_id IS NULL, NULL, coalesce(wanted_columns, list_sort(map_keys(cells)), []))
        AS cell_names,
    [cells[name] FOR name IN cell_names] AS cell_values
FROM polls
ASOF LEFT JOIN last_per_moment AS stored
    ON stored.step_id = polls.step_id AND polled_at >= emitted_at
