SELECT
    raw_id,
    step_id,
    cells['label'] AS label,
    {{parts/as_integer: cells['qty']; INT}} AS qty,
    {{parts/as_floating: cells['amount']; DOUBLE}} AS amount,
    {{parts/as_price: cells['price']}} AS price,
    {{parts/as_boolean: cells['active']}} AS active,
    {{parts/as_date: cells['due_on']}} AS due_on,
    {{parts/as_timestamp: cells['seen_at']}} AS seen_at,
    {{parts/as_floating: cells['unit cost']; DOUBLE}} AS unit_cost,
    cells['owner''s.tag'] AS owner_tag
FROM raw_rows
