-- The columns of the steps that have no unsupported type.
SELECT * FROM {{declared_schemas}}
QUALIFY bool_and(data_type IS NOT NULL) OVER (PARTITION BY step_id)
