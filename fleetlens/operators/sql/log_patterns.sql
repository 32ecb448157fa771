-- Log lines that differ only in ids and numbers, counted together.
WITH l AS (
  SELECT *, regexp_replace(regexp_extract(line, '^[^\n\r]*'), '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
  FROM container_logs WHERE line IS NOT NULL
)
SELECT container, stream, pattern, count(*) AS lines, count(DISTINCT pod_id) AS pods,
       count(DISTINCT cluster_id) AS clusters, min(ts) AS first_ts, max(ts) AS last_ts
FROM l GROUP BY ALL
