-- Requested CPU and memory per node and hour against the node's capacity.
WITH s AS (
  SELECT * FROM pod_usage
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), pp AS (
  SELECT node_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, pod_id, max(cluster_id) AS cluster_id,
         max(coalesce(req_cpu_m, 0)) AS rc, max(coalesce(req_mem_mi, 0)) AS rm
  FROM s GROUP BY ALL
), pn AS (
  SELECT node_id, hour, max(cluster_id) AS cluster_id, count(*) AS pods,
         sum(rc) AS requested_cpu_m, sum(rm) AS requested_mem_mi FROM pp GROUP BY ALL
), nodes AS (SELECT unnest(nodes, recursive := true) FROM clusters)
SELECT pn.cluster_id, pn.node_id, pn.hour AT TIME ZONE 'UTC' AS hour, pn.pods,
       CAST(pn.requested_cpu_m AS BIGINT) AS requested_cpu_m, n.cpu_m,
       CAST(pn.requested_mem_mi AS BIGINT) AS requested_mem_mi, n.mem_mi,
       coalesce(pn.requested_cpu_m > n.cpu_m, false) OR coalesce(pn.requested_mem_mi > n.mem_mi, false) AS overcommitted
FROM pn LEFT JOIN nodes n ON n.node_id = pn.node_id
