-- Usage and cost per cluster and namespace in daily windows.
WITH s AS (
  SELECT * FROM pod_usage WHERE duration_s > 0
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), d AS (
  SELECT date_trunc('day', s.ts AT TIME ZONE 'UTC') AS ws, s.cluster_id, s.namespace, s.duration_s,
         s.duration_s * coalesce(greatest(s.req_cpu_m, s.cpu_m), 0) * k.cpu_price
         + s.duration_s * coalesce(greatest(s.req_mem_mi, s.mem_mi), 0) * k.mem_price AS cost
  FROM s JOIN clusters k USING (cluster_id)
)
SELECT ws AT TIME ZONE 'UTC' AS window_start, (ws + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS window_end,
       cluster_id, namespace, count(*) AS samples, CAST(sum(duration_s) AS BIGINT) AS usage_s,
       CAST(sum(cost) AS BIGINT) AS cost
FROM d GROUP BY ALL
