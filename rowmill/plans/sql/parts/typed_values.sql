-- The rows of $1, with `text` converted to `data_type`.
SELECT
    *,
    if(data_type IN ('string', 'binary'), text, NULL) AS text_value,
    CASE data_type
        WHEN 'tinyint' THEN {{parts/as_integer: text; TINYINT}}
        WHEN 'smallint' THEN {{parts/as_integer: text; SMALLINT}}
        WHEN 'int' THEN {{parts/as_integer: text; INT}}
        WHEN 'bigint' THEN {{parts/as_integer: text; BIGINT}}
    END AS long_value,
    CASE
        WHEN data_type = 'float' THEN {{parts/as_floating: text; FLOAT}}::DOUBLE
        WHEN data_type = 'double' THEN {{parts/as_floating: text; DOUBLE}}
        WHEN n_places IS NOT NULL THEN
            ({{parts/decimal_digits: text; n_digits; n_places}} || 'e-' || n_places)::DOUBLE
    END AS double_value,
    if(data_type = 'boolean', {{parts/as_boolean: text}}, NULL) AS boolean_value,
    CASE data_type
        WHEN 'date' THEN {{parts/as_date: text}}::TIMESTAMP
        WHEN 'timestamp' THEN {{parts/as_timestamp: text}}
    END AS time_value,
    text IS NOT NULL AND text_value IS NULL AND long_value IS NULL AND double_value IS NULL
        AND boolean_value IS NULL AND time_value IS NULL AS failed
FROM (
    SELECT
        *,
        try_cast(regexp_extract(data_type, '\((\d+)', 1) AS INT) AS n_digits,
        try_cast(regexp_extract(data_type, '(\d+)\)', 1) AS INT) AS n_places
    FROM $1
    WHERE data_type IS NOT NULL
)
