WITH lists AS (
    SELECT row_id, step_id, column_names, coalesce(row_values, column_values) AS texts
    FROM added_rows JOIN step_defs USING (step_id)
)
SELECT
    row_id,
    step_id,
    [
        column_names[place] FOR place IN generate_series(1, least(len(column_names), len(texts)))
        IF column_names[place] IS NOT NULL
            AND list_position(column_names, column_names[place]) = place
    ] AS cell_names,
    [{{parts/paired_text: name; column_names; texts}} FOR name IN cell_names] AS cell_values
FROM lists
