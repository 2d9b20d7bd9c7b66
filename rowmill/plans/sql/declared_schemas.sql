WITH lists AS (
    SELECT
        step_id,
        {{parts/step_names}} AS names,
        if(step_mode = 'continuous', ['string', 'string'] || column_types, column_types) AS types
    FROM step_defs
),
pairs AS (
    SELECT
        step_id,
        place,
        names[place] AS column_name,
        lower(replace(types[place], ' ', '')) AS written
    FROM lists, unnest(range(1, least(len(names), len(types)) + 1)) AS places(place)
),
written_types AS (
    SELECT
        step_id,
        column_name,
        min(place) AS first_place,
        last(written ORDER BY place) AS type_name,
        coalesce(try_cast(regexp_extract(type_name, '\((\d+)', 1) AS HUGEINT), 10) AS p,
        coalesce(try_cast(regexp_extract(type_name, ',(\d+)', 1) AS HUGEINT), 0) AS s
    FROM pairs
    WHERE column_name IS NOT NULL
    GROUP BY step_id, column_name
)
SELECT
    step_id,
    row_number() OVER (PARTITION BY step_id ORDER BY first_place)::INT AS position,
    column_name,
    CASE
        WHEN regexp_full_match(type_name, 'string|(var)?char\(\d+\)') THEN 'string'
        WHEN type_name IN ('tinyint', 'byte') THEN 'tinyint'
        WHEN type_name IN ('smallint', 'short') THEN 'smallint'
        WHEN type_name IN ('int', 'integer') THEN 'int'
        WHEN type_name IN ('bigint', 'long') THEN 'bigint'
        WHEN type_name IN ('float', 'real') THEN 'float'
        WHEN type_name IN ('double', 'boolean', 'binary', 'date', 'timestamp') THEN type_name
        WHEN regexp_full_match(type_name, '(decimal|dec|numeric)(\(\d+(,\d+)?\))?')
            AND p BETWEEN 1 AND 38 AND s <= p THEN 'decimal(' || p || ',' || s || ')'
    END AS data_type
FROM written_types
