SELECT * FROM {{argmax_row_per_step}}
ORDER BY qty DESC, emitted_at DESC, raw_id DESC
LIMIT 1
