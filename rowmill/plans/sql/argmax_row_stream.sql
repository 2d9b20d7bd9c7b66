SELECT step_id, raw_id, emitted_at, label, qty FROM {{argmax_row_per_step}}
