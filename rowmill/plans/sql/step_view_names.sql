SELECT
    step_id,
    flow_id,
    regexp_replace(step_name, '[^A-Za-z0-9_]', '_', 'g') AS view_name,
    first_value(step_id) OVER (
        PARTITION BY flow_id, lower(view_name) ORDER BY set_up_at, step_id
    ) AS owner_step_id,
    owner_step_id <> step_id AS clashes
FROM step_defs
