SELECT
    command_id,
    drains.step_id,
    issued_at,
    count(tick_id) AS n_pending,
    coalesce(epoch_us(max(arrived_at)) - epoch_us(issued_at), 0) AS wait_us
FROM (SELECT DISTINCT * FROM step_commands WHERE command = 'drain') AS drains
LEFT JOIN {{parts/read_ticks}} AS ticks
    ON ticks.step_id = drains.step_id AND ticked_at <= issued_at AND issued_at < arrived_at
GROUP BY command_id, drains.step_id, issued_at
