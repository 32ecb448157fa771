-- Newest sync observation per application.
SELECT cluster_id, app, CAST(rank AS INTEGER) AS rank, ts, sync_status, health, revision FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id, app ORDER BY ts DESC, event_id DESC) AS rank FROM sync_log
) WHERE rank <= 1
