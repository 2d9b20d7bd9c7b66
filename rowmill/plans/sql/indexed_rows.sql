SELECT
    step_id,
    'This is a modified data set.' AS column_one,
    i AS column_two,
    i + '0.9998'::DOUBLE AS column_three
FROM step_defs, unnest(generate_series(1, coalesce(row_limit, 1000))) AS numbers(i)
WHERE step_mode = 'bounded'
