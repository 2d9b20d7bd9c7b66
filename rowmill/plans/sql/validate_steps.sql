WITH declared AS {{declared_schemas}},
steps AS (
    SELECT
        *,
        {{parts/step_names}} AS names,
        [
            translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN names IF name IS NOT NULL
        ] AS folded
    FROM step_defs
)
SELECT step_id, 'no_columns' AS fault, true AS refused FROM steps ANTI JOIN declared USING (step_id)
UNION
SELECT step_id, 'unsupported_type', true FROM declared WHERE data_type IS NULL
UNION
SELECT step_id, 'unequal_lists', false FROM steps
WHERE len(column_names) <> len(column_types) OR len(column_names) <> len(column_values)
UNION
SELECT step_id, 'null_name', false FROM steps WHERE len(folded) < len(names)
UNION
SELECT step_id, 'repeated_name', false FROM steps WHERE list_unique(folded) < len(folded)
UNION
SELECT step_id, 'bad_delay', false FROM steps
WHERE step_mode = 'continuous' AND (delay_ms IS NULL OR delay_ms < 0)
