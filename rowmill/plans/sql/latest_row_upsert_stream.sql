SELECT step_id, row_id, added_at, row_values
FROM added_rows
QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY added_at DESC, row_id DESC) = 1
