-- Capacity, allocated and unused cost per declared node and UTC day.
WITH s AS (
  SELECT * FROM pod_usage WHERE duration_s > 0
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), c AS (
  SELECT s.node_id, CAST(s.ts AT TIME ZONE 'UTC' AS DATE) AS day,
         s.duration_s * coalesce(greatest(s.req_cpu_m, s.cpu_m), 0) * k.cpu_price
         + s.duration_s * coalesce(greatest(s.req_mem_mi, s.mem_mi), 0) * k.mem_price AS cost
  FROM s JOIN clusters k USING (cluster_id)
), nd AS (SELECT node_id, day, sum(cost) AS allocated_cost FROM c GROUP BY ALL),
n AS (SELECT cluster_id, cpu_price, mem_price, unnest(nodes, recursive := true) FROM clusters),
j AS (
  SELECT n.cluster_id, nd.node_id, nd.day, 86400 * (n.cpu_m * n.cpu_price + n.mem_mi * n.mem_price) AS capacity_cost,
         nd.allocated_cost
  FROM nd JOIN n ON n.node_id = nd.node_id
)
SELECT cluster_id, node_id, day, CAST(capacity_cost AS BIGINT) AS capacity_cost, CAST(allocated_cost AS BIGINT) AS allocated_cost,
       CAST(greatest(capacity_cost - allocated_cost, 0) AS BIGINT) AS unused_cost,
       CAST(allocated_cost AS DOUBLE) / nullif(capacity_cost, 0) AS allocated_share
FROM j
