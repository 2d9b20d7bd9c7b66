SELECT window_start, window_end, sum(n_rows)::BIGINT AS n_rows
FROM {{window_counts_5s}}
GROUP BY window_start, window_end
