SELECT
    raw_id,
    column_name,
    {{parts/as_date: text}} AS as_date,
    {{parts/as_timestamp: text}} AS as_timestamp
FROM {{parts/raw_cells}}
WHERE column_name IN ('due_on', 'seen_at')
