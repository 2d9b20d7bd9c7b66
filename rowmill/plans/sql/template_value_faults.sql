WITH texts AS (
    SELECT *, {{parts/paired_text: column_name; column_names; column_values}} AS text
    FROM step_defs JOIN {{declared_schemas}} USING (step_id)
)
SELECT step_id, column_name, data_type, text AS raw_text
FROM {{parts/typed_values: texts}}
WHERE failed
