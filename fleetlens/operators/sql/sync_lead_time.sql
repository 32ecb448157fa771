-- Time from a revision's first sighting to its first successful sync.
SELECT cluster_id, app, revision, min(ts) AS first_seen, min(ts) FILTER (WHERE phase = 'Succeeded') AS deployed_at,
       count(op_id) AS attempts,
       (epoch_us(min(ts) FILTER (WHERE phase = 'Succeeded')) - epoch_us(min(ts))) / 1e6 AS lead_s
FROM sync_log GROUP BY ALL
