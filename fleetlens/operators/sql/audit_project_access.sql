-- Applications outside their project's grants, unused grants and missing projects.
WITH cur AS (
  SELECT *, lower(trim(name)) AS app FROM applications
  QUALIFY row_number() OVER (PARTITION BY cluster_id, lower(trim(name)) ORDER BY observed_at DESC) = 1
), proj AS (
  SELECT cluster_id, unnest(projects, recursive := true) FROM clusters
), grants AS (
  SELECT cluster_id, project, flatten(list(coalesce(target_namespaces, []))) AS namespaces,
         flatten(list(coalesce([h.url FOR h IN helm_repos], []))) AS chart_repos, list(git_repo_url) AS git_repos
  FROM proj GROUP BY ALL
), j AS (
  SELECT c.cluster_id, c.project, c.app, c.helm_chart, c.helm_repo_url, c.target_namespace, g.namespaces, g.chart_repos, g.git_repos
  FROM cur c LEFT JOIN grants g ON g.cluster_id = c.cluster_id AND g.project = c.project
), allow AS (
  SELECT DISTINCT * FROM (
    SELECT cluster_id, project, 'namespace' AS kind, unnest(target_namespaces) AS value FROM proj
    UNION ALL SELECT cluster_id, project, 'chart_repo', unnest(helm_repos).url FROM proj
  ) WHERE value IS NOT NULL AND NOT regexp_matches(value, '^\s*$')
)
SELECT DISTINCT * FROM (
  SELECT cluster_id, project, 'repo_not_allowed' AS finding, app, helm_repo_url AS value FROM j
  WHERE namespaces IS NOT NULL AND helm_chart IS NOT NULL AND NOT regexp_matches(helm_chart, '^\s*$')
    AND NOT coalesce(list_contains(list_concat(git_repos, chart_repos), helm_repo_url), false)
  UNION ALL
  SELECT cluster_id, project, 'namespace_not_allowed', app, target_namespace FROM j
  WHERE namespaces IS NOT NULL AND target_namespace IS NOT NULL AND NOT coalesce(list_contains(namespaces, target_namespace), false)
  UNION ALL
  SELECT cluster_id, project, 'project_missing', app, project FROM j WHERE namespaces IS NULL
  UNION ALL
  SELECT a.cluster_id, a.project, 'unused_namespace', NULL, a.value FROM allow a WHERE a.kind = 'namespace'
    AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.cluster_id = a.cluster_id AND c.project = a.project AND c.target_namespace = a.value)
  UNION ALL
  SELECT a.cluster_id, a.project, 'unused_chart_repo', NULL, a.value FROM allow a WHERE a.kind = 'chart_repo'
    AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.cluster_id = a.cluster_id AND c.project = a.project AND c.helm_repo_url = a.value
                      AND NOT regexp_matches(coalesce(c.helm_chart, ''), '^\s*$'))
)
