SELECT 'Value' AS column_one, 200 AS column_two, '303.33'::DOUBLE AS column_three
FROM step_defs, unnest(range(row_limit))
