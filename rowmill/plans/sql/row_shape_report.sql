SELECT
    step_id,
    count(*) AS n_rows,
    count(*) FILTER (row_values IS NULL) AS n_default,
    count(*) FILTER (len(row_values) = len(column_names)) AS n_exact,
    count(*) FILTER (len(row_values) < len(column_names)) AS n_short,
    count(*) FILTER (len(row_values) > len(column_names)) AS n_long,
    sum(greatest(len(row_values) - len(column_names), 0))::BIGINT AS n_dropped_values
FROM added_rows JOIN step_defs USING (step_id)
GROUP BY step_id
