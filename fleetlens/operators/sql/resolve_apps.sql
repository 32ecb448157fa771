-- Effective source and sync policy of every application.
WITH cur AS (
  SELECT *, lower(trim(name)) AS app FROM applications
  QUALIFY row_number() OVER (PARTITION BY cluster_id, lower(trim(name)) ORDER BY observed_at DESC) = 1
), proj AS (
  SELECT cluster_id, unnest(projects, recursive := true) FROM clusters
), p1 AS (
  SELECT * FROM proj QUALIFY row_number() OVER (PARTITION BY cluster_id, project ORDER BY git_repo_url) = 1
), j AS (
  SELECT c.*, p1.git_repo_url, p1.git_branch, p1.project IS NOT NULL AS found,
         coalesce(c.helm_chart, '') = '' AS git
  FROM cur c LEFT JOIN p1 ON p1.cluster_id = c.cluster_id AND p1.project = c.project
)
SELECT cluster_id, app, project, target_namespace, CASE WHEN git THEN 'git' ELSE 'helm' END AS source_kind,
       CASE WHEN git THEN git_repo_url ELSE coalesce(helm_repo_url, '') END AS repo_url,
       CASE WHEN git THEN NULL ELSE helm_chart END AS chart,
       CASE WHEN git THEN CASE WHEN found THEN coalesce(git_branch, 'main') END ELSE coalesce(helm_version, '') END AS target_revision,
       CASE WHEN git THEN coalesce(path, '') END AS path,
       coalesce(auto_sync, true) AS auto_sync,
       coalesce(auto_sync, true) AND coalesce(self_heal, true) AS self_heal,
       coalesce(auto_sync, true) AND coalesce(prune, true) AS prune
FROM j
