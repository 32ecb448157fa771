-- Applications and current sync status counts per project.
WITH a AS (
  SELECT cluster_id, lower(trim(name)) AS app, arg_max(project, (observed_at, project)) AS project
  FROM applications GROUP BY ALL
), s AS (
  SELECT cluster_id, app, sync_status FROM sync_log
  QUALIFY row_number() OVER (PARTITION BY cluster_id, app ORDER BY ts DESC, event_id DESC) = 1
)
SELECT a.cluster_id, a.project, list_sort(list_distinct(list(a.app))) AS apps,
       count(*) FILTER (WHERE s.sync_status = 'Synced') AS synced,
       count(*) FILTER (WHERE s.sync_status = 'OutOfSync') AS out_of_sync,
       count(*) FILTER (WHERE s.sync_status = 'Unknown') AS unknown,
       count(*) FILTER (WHERE s.sync_status IS NULL) AS unreported
FROM a LEFT JOIN s ON s.cluster_id = a.cluster_id AND s.app = a.app GROUP BY ALL
