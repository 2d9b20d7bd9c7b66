-- DuckDB respells long numbers and takes the first of two members with one name, so this states
-- the result only for objects without either.
WITH members AS (
    SELECT event_id, try(props ->> '$.k') AS k, try(props ->> '$.none') AS missing FROM events
)
SELECT
    event_id,
    {{parts/as_integer: k; INT}} AS k_int,
    {{parts/as_floating: k; DOUBLE}} AS k_double,
    {{parts/as_integer: missing; INT}} AS absent
FROM members
