-- Monthly bill per account and namespace, unallocated capacity included.
WITH s AS (
  SELECT * FROM pod_usage WHERE duration_s > 0
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), c AS (
  SELECT s.cluster_id, k.account_id, s.node_id, s.namespace, CAST(s.ts AT TIME ZONE 'UTC' AS DATE) AS day,
         s.duration_s * coalesce(greatest(s.req_cpu_m, s.cpu_m), 0) * k.cpu_price
         + s.duration_s * coalesce(greatest(s.req_mem_mi, s.mem_mi), 0) * k.mem_price AS cost
  FROM s JOIN clusters k USING (cluster_id)
), nodes AS (
  SELECT cluster_id, n.node_id, 86400 * (n.cpu_m * cpu_price + n.mem_mi * mem_price) AS capacity
  FROM (SELECT cluster_id, cpu_price, mem_price, unnest(nodes) AS n FROM clusters)
), idle AS (
  SELECT n.cluster_id, d.day, sum(greatest(n.capacity - d.cost, 0)) AS unallocated
  FROM (SELECT node_id, day, sum(cost) AS cost FROM c GROUP BY ALL) d JOIN nodes n USING (node_id) GROUP BY ALL
), ns AS (
  SELECT cluster_id, account_id, day, namespace, sum(cost) AS cost, sum(sum(cost)) OVER w AS total, count(*) OVER w AS n
  FROM c GROUP BY cluster_id, account_id, day, namespace WINDOW w AS (PARTITION BY cluster_id, day)
), bill AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, account_id, namespace, CAST(sum(cost) AS BIGINT) AS usage_cost,
         coalesce(sum(unallocated * CASE WHEN total = 0 THEN 1.0::DOUBLE / n ELSE cost::DOUBLE / total END), 0) AS idle_share
  FROM ns LEFT JOIN idle USING (cluster_id, day) GROUP BY ALL
)
SELECT *, usage_cost + idle_share AS total_cost,
       (usage_cost + idle_share) / nullif(sum(usage_cost + idle_share) OVER (PARTITION BY month, account_id), 0) AS cost_share
FROM bill
