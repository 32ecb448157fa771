-- Network counter resets per pod and UTC day.
WITH s AS (
  SELECT * FROM pod_usage QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), r AS (
  SELECT *, coalesce(net_bytes_total < lag(net_bytes_total) OVER (PARTITION BY pod_id ORDER BY ts, sample_id), false) AS reset
  FROM s
)
SELECT pod_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, max(cluster_id) AS cluster_id, max(namespace) AS namespace,
       max(app) AS app, count(*) AS samples, count(*) FILTER (WHERE reset) AS restarts
FROM r GROUP BY ALL
