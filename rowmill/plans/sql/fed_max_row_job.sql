WITH fed AS (SELECT * FROM step_defs WHERE step_mode = 'fed'),
stored AS (
    SELECT step_id, NULL AS row_id, NULL AS added_at, column_values AS texts FROM fed
    UNION ALL
    SELECT step_id, row_id, added_at, coalesce(row_values, column_values)
    FROM added_rows JOIN fed USING (step_id)
)
SELECT
    step_id,
    count(*) OVER (PARTITION BY step_id) AS n_rows,
    {{parts/as_integer: texts[2]; INT}} AS max_score,
    if(max_score IS NULL, NULL, stored.row_id) AS row_id,
    if(max_score IS NULL, NULL, texts) AS row_values
FROM stored
QUALIFY row_number() OVER (
    PARTITION BY step_id
    ORDER BY max_score DESC NULLS LAST, added_at DESC NULLS LAST, stored.row_id DESC
) = 1
