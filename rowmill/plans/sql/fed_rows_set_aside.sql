SELECT
    added_rows.*,
    CASE
        WHEN step_mode IS NULL THEN 'unknown_step'
        WHEN step_mode <> 'fed' THEN 'not_a_fed_step'
        ELSE fault
    END AS reason
FROM added_rows
LEFT JOIN step_defs USING (step_id)
LEFT JOIN (FROM {{validate_steps}} WHERE refused) USING (step_id)
WHERE reason IS NOT NULL
