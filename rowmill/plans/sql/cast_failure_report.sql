WITH texts AS (
    SELECT raw_id, step_id, emitted_at, column_name, data_type, cells[column_name] AS text
    FROM raw_rows JOIN {{declared_schemas}} USING (step_id)
)
SELECT
    step_id,
    column_name,
    data_type,
    count(*) AS n_rows,
    count(*) FILTER (text IS NULL) AS n_missing,
    count(*) FILTER (failed) AS n_failed,
    first(text ORDER BY emitted_at, raw_id) FILTER (failed) AS first_bad_text
FROM {{parts/typed_values: texts}}
GROUP BY step_id, column_name, data_type
