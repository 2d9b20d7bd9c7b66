SELECT
    step_id,
    delay_ms,
    count(*) AS n_gaps,
    min(gap) AS min_gap_us,
    sum(gap)::DOUBLE / count(*) AS mean_gap_us,
    max(gap) AS max_gap_us,
    count(*) FILTER (gap < delay_ms::HUGEINT * 1000) AS n_too_fast
FROM {{parts/tick_gaps}} AS gaps
WHERE NOT EXISTS (
    FROM step_commands
    WHERE step_id = gaps.step_id AND command = 'stop' AND issued_at >= earlier AND issued_at < later
)
GROUP BY step_id, delay_ms
