SELECT label, count(*) AS n_rows, sum(qty)::BIGINT AS sum_qty, max(price) AS max_price
FROM {{typed_projection}}
GROUP BY label
