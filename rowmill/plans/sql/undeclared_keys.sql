SELECT
    step_id,
    cell_key,
    count(*) AS n_rows,
    min(emitted_at) AS first_seen,
    max(emitted_at) AS last_seen
FROM (SELECT step_id, emitted_at, unnest(map_keys(cells)) AS cell_key FROM raw_rows)
LEFT JOIN step_defs USING (step_id)
WHERE list_contains({{parts/step_names}}, cell_key) IS NOT true
GROUP BY step_id, cell_key
