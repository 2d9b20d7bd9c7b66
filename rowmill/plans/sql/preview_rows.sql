SELECT
    step_id,
    place::INT AS row_no,
    row_id,
    row_values,
    [
        if(length(text) > 20, left(text, 17) || '...', coalesce(text, 'null'))
        FOR text IN row_values
    ] AS short_values
FROM {{parts/numbered_added_rows}}
WHERE place <= 20
