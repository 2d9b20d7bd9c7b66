SELECT
    step_id,
    raw_id,
    emitted_at,
    cells['label'] AS label,
    {{parts/as_integer: cells['qty']; INT}} AS qty,
    {{parts/as_floating: cells['amount']; DOUBLE}} AS amount
FROM raw_rows
WHERE qty IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY qty DESC, emitted_at DESC, raw_id DESC) = 1
