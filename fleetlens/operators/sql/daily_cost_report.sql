-- Cost per day, cluster and namespace, with a cluster total per day.
WITH s AS (
  SELECT * FROM pod_usage WHERE duration_s > 0
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), c AS (
  SELECT CAST(s.ts AT TIME ZONE 'UTC' AS DATE) AS day, s.cluster_id, s.namespace,
         s.duration_s * coalesce(greatest(s.req_cpu_m, s.cpu_m), 0) * k.cpu_price AS cpu_cost,
         s.duration_s * coalesce(greatest(s.req_mem_mi, s.mem_mi), 0) * k.mem_price AS mem_cost
  FROM s JOIN clusters k USING (cluster_id)
)
SELECT day, cluster_id, namespace, count(*) AS samples, CAST(sum(cpu_cost) AS BIGINT) AS cpu_cost,
       CAST(sum(mem_cost) AS BIGINT) AS mem_cost,
       CAST(sum(cpu_cost) + sum(mem_cost) AS BIGINT) AS cost
FROM c GROUP BY GROUPING SETS ((day, cluster_id, namespace), (day, cluster_id))
