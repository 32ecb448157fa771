-- Out-of-sync episodes per application with time to heal; open episodes kept.
WITH s AS (
  SELECT *, lag(sync_status) OVER w AS prev,
         min(ts) FILTER (WHERE sync_status = 'Synced') OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS healed_at
  FROM sync_log WHERE sync_status IN ('Synced', 'OutOfSync')
  WINDOW w AS (PARTITION BY cluster_id, app ORDER BY ts, event_id)
)
SELECT cluster_id, app, ts AS started_at, healed_at, (epoch_us(healed_at) - epoch_us(ts)) / 1e6 AS heal_s
FROM s WHERE sync_status = 'OutOfSync' AND (prev IS NULL OR prev = 'Synced')
