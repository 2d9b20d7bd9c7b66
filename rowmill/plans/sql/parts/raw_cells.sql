SELECT raw_id, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS text
FROM raw_rows
