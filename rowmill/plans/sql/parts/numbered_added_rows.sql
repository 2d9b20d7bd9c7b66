SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY added_at, row_id) AS place
FROM added_rows
