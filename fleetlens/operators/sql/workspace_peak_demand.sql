-- Most workspaces, cores and memory in use at one moment of each day.
WITH s AS (
  SELECT *, ts AT TIME ZONE 'UTC' AS t, lead(ts AT TIME ZONE 'UTC') OVER (PARTITION BY owner, workspace ORDER BY ts, session_id) AS next
  FROM workspace_sessions
), last AS (SELECT CAST(min(t) AS DATE) AS first, CAST(max(t) AS DATE) AS last FROM s),
r AS (
  SELECT t AS a, least(CASE WHEN duration_s IS NULL THEN coalesce(next, last + INTERVAL 1 DAY) ELSE t + to_seconds(duration_s) END,
                       last + INTERVAL 1 DAY) AS b, coalesce(cpu_count, 4) AS cores, coalesce(memory_gb, 8) AS mem
  FROM s, last WHERE start_count > 0
), days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM last),
moments AS (
  SELECT day, CAST(day AS TIMESTAMP) AS m FROM days
  UNION SELECT CAST(a AS DATE), a FROM r WHERE b > a
), used AS (
  SELECT day, m, count(r.a) AS n, coalesce(sum(cores), 0) AS cores, coalesce(sum(mem), 0) AS mem
  FROM moments LEFT JOIN r ON r.a <= m AND r.b > m GROUP BY ALL
)
SELECT day, max(n) AS peak_running, CAST(max(cores) AS BIGINT) AS peak_cores, CAST(max(mem) AS BIGINT) AS peak_memory_gb,
       first(m ORDER BY cores DESC, m) AT TIME ZONE 'UTC' AS peak_at
FROM used GROUP BY day
