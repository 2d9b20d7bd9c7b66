SELECT
    raw_id,
    column_name,
    {{parts/as_integer: text; TINYINT}} AS as_tinyint,
    {{parts/as_integer: text; SMALLINT}} AS as_smallint,
    {{parts/as_integer: text; INT}} AS as_int,
    {{parts/as_integer: text; BIGINT}} AS as_bigint
FROM {{parts/raw_cells}}
