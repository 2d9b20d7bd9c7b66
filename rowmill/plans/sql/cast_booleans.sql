SELECT raw_id, column_name, {{parts/as_boolean: text}} AS as_boolean
FROM {{parts/raw_cells}}
