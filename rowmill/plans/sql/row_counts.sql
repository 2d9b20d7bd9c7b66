SELECT step_id, step_name, count(row_id) AS n_rows
FROM step_defs FULL JOIN added_rows USING (step_id)
GROUP BY ALL
