-- Ten most expensive pods per cluster.
WITH s AS (
  SELECT * FROM pod_usage WHERE duration_s > 0
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), p AS (
  SELECT s.pod_id, max(s.cluster_id) AS cluster_id, max(s.namespace) AS namespace, max(s.app) AS app,
         CAST(sum(s.duration_s * coalesce(greatest(s.req_cpu_m, s.cpu_m), 0) * k.cpu_price
             + s.duration_s * coalesce(greatest(s.req_mem_mi, s.mem_mi), 0) * k.mem_price) AS BIGINT) AS cost
  FROM s JOIN clusters k USING (cluster_id) GROUP BY s.pod_id
)
SELECT cluster_id, CAST(rank AS INTEGER) AS rank, pod_id, namespace, app, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY cost DESC, pod_id) AS rank FROM p
) WHERE rank <= 10
