WITH templates AS (
    SELECT
        step_id,
        greatest(coalesce(row_limit, 1000), 0) AS expected_rows,
        list_sort(list_distinct(column_names[1:len(column_values)])) AS names,
        [{{parts/paired_text: name; column_names; column_values}} FOR name IN names] AS texts
    FROM step_defs
    WHERE step_mode = 'bounded'
)
SELECT
    step_id,
    expected_rows,
    count(DISTINCT raw_id) AS n_rows,
    count(DISTINCT raw_id) FILTER (
        list_sort(map_keys(cells)) IS DISTINCT FROM names
        OR [cells[name] FOR name IN names] IS DISTINCT FROM texts
    ) AS n_different,
    n_rows = expected_rows AND n_different = 0 AS complete
FROM templates LEFT JOIN raw_rows USING (step_id)
GROUP BY step_id, expected_rows
