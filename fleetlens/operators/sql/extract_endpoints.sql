-- First and last URL printed by each container, and how many.
WITH m AS (
  SELECT cluster_id, pod_id, container, ts, log_id, unnest(regexp_extract_all(line, 'https?://\S+')) AS url,
         generate_subscripts(regexp_extract_all(line, 'https?://\S+'), 1) AS pos
  FROM container_logs WHERE line IS NOT NULL
)
SELECT cluster_id, pod_id, container, arg_min(url, (ts, log_id, pos)) AS first_url,
       arg_max(url, (ts, log_id, pos)) AS last_url, count(*) AS urls
FROM m GROUP BY ALL
