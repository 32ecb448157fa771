-- Distinct Git repository, chart repository and namespace grants of every project.
WITH p AS (SELECT cluster_id, unnest(projects, recursive := true) FROM clusters),
g AS (
  SELECT cluster_id, project, 'repo' AS kind, git_repo_url AS value FROM p
  UNION ALL SELECT cluster_id, project, 'chart_repo', unnest(helm_repos).url FROM p
  UNION ALL SELECT cluster_id, project, 'namespace', unnest(target_namespaces) FROM p
)
SELECT DISTINCT * FROM g WHERE value IS NOT NULL AND NOT regexp_matches(value, '^\s*$')
