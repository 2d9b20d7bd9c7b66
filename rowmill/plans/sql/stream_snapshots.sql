SELECT snapshot_no, step_id, count(*) AS n_rows, max(added_at) AS last_added_at
FROM added_rows
JOIN (
    VALUES (1, TIMESTAMP '2025-10-28'), (2, TIMESTAMP '2025-11-01'), (3, TIMESTAMP 'infinity')
) AS snapshots(snapshot_no, loaded_until) ON added_at < loaded_until
GROUP BY snapshot_no, step_id
