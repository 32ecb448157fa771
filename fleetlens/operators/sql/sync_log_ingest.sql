-- Valid GitOps sync-log rows, one per event_id.
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM sync_log
WHERE coalesce(sync_status IN ('Synced', 'OutOfSync', 'Unknown'), false)
  AND (op_id IS NULL) = (attempt IS NULL) AND NOT coalesce(attempt < 1, false)
  AND (phase IS NULL OR phase IN ('Succeeded', 'Failed', 'Error'))
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts,
  length(to_json(sync_log)) - length(replace(to_json(sync_log), ':null', ''))) = 1
