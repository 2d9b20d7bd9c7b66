SELECT raw_id, step_id, label, qty, amount FROM {{typed_projection}}
