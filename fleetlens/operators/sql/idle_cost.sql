-- Unallocated node capacity and cost in hours without LLM calls, per cluster and day.
WITH s AS (
  SELECT * FROM pod_usage WHERE duration_s > 0
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), c AS (
  SELECT s.cluster_id, s.node_id, CAST(s.ts AT TIME ZONE 'UTC' AS DATE) AS day,
         date_trunc('hour', s.ts AT TIME ZONE 'UTC') AS hour,
         s.duration_s * coalesce(greatest(s.req_cpu_m, s.cpu_m), 0) * k.cpu_price
         + s.duration_s * coalesce(greatest(s.req_mem_mi, s.mem_mi), 0) * k.mem_price AS cost
  FROM s JOIN clusters k USING (cluster_id)
), call_hours AS (
  SELECT DISTINCT cluster_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour FROM llm_calls
), hourly AS (
  SELECT c.cluster_id, c.day, c.hour, sum(c.cost) AS cost,
         bool_and(h.cluster_id IS NULL) AS idle
  FROM c LEFT JOIN call_hours h ON h.cluster_id = c.cluster_id AND h.hour = c.hour
  GROUP BY ALL
), daily AS (
  SELECT cluster_id, day, sum(cost) AS allocated_cost, count(*) FILTER (WHERE idle) AS idle_hours,
         coalesce(sum(cost) FILTER (WHERE idle), 0) AS idle_allocated_cost
  FROM hourly GROUP BY ALL
), nodes AS (
  SELECT k.cluster_id, n.node_id, n.cpu_m, n.mem_mi, k.cpu_price, k.mem_price
  FROM clusters k, (SELECT cluster_id, unnest(nodes, recursive := true) FROM clusters) n
  WHERE n.cluster_id = k.cluster_id
), node_day AS (
  SELECT node_id, day, sum(cost) AS node_cost FROM c GROUP BY ALL
), cap AS (
  SELECT n.cluster_id, d.day, sum(86400 * (n.cpu_m * n.cpu_price + n.mem_mi * n.mem_price)) AS capacity_cost,
         sum(greatest(86400 * (n.cpu_m * n.cpu_price + n.mem_mi * n.mem_price) - d.node_cost, 0)) AS unallocated_cost
  FROM node_day d JOIN nodes n ON n.node_id = d.node_id GROUP BY ALL
)
SELECT d.cluster_id, d.day, CAST(coalesce(cap.capacity_cost, 0) AS BIGINT) AS capacity_cost,
       CAST(d.allocated_cost AS BIGINT) AS allocated_cost,
       CAST(coalesce(cap.unallocated_cost, 0) AS BIGINT) AS unallocated_cost,
       d.idle_hours, CAST(d.idle_allocated_cost AS BIGINT) AS idle_allocated_cost
FROM daily d LEFT JOIN cap ON cap.cluster_id = d.cluster_id AND cap.day = d.day
