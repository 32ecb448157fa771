-- Field-level changes between consecutive observations of each application.
WITH a AS (
  SELECT DISTINCT cluster_id, lower(trim(name)) AS app, observed_at,
         coalesce(project, '') AS project, coalesce(path, '') AS path, coalesce(target_namespace, '') AS target_namespace,
         CASE WHEN coalesce(auto_sync, true) THEN 'true' ELSE 'false' END AS auto_sync,
         CASE WHEN coalesce(self_heal, true) THEN 'true' ELSE 'false' END AS self_heal,
         CASE WHEN coalesce(prune, true) THEN 'true' ELSE 'false' END AS prune,
         coalesce(helm_chart, '') AS helm_chart, coalesce(helm_repo_url, '') AS helm_repo_url,
         coalesce(helm_version, '') AS helm_version, coalesce(helm_values, '') AS helm_values,
         CAST(synced_revision AS VARCHAR) AS synced_revision
  FROM applications
), o AS (
  SELECT *, row_number() OVER w AS n,
         lag([project, path, target_namespace, auto_sync, self_heal, prune, helm_chart, helm_repo_url, helm_version, helm_values, synced_revision]) OVER w AS prev
  FROM a WINDOW w AS (PARTITION BY cluster_id, app ORDER BY observed_at, project, path, target_namespace, auto_sync,
                      self_heal, prune, helm_chart, helm_repo_url, helm_version, helm_values, synced_revision)
), e AS (
  SELECT cluster_id, app, observed_at,
         unnest(['project', 'path', 'target_namespace', 'auto_sync', 'self_heal', 'prune', 'helm_chart', 'helm_repo_url', 'helm_version', 'helm_values', 'synced_revision']) AS field,
         unnest(prev) AS old_value,
         unnest([project, path, target_namespace, auto_sync, self_heal, prune, helm_chart, helm_repo_url, helm_version, helm_values, synced_revision]) AS new_value
  FROM o WHERE n > 1
)
SELECT * FROM e WHERE old_value IS DISTINCT FROM new_value
