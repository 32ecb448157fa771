-- Mean and peak CPU and memory, and distinct pods, per cluster, namespace and day.
WITH s AS (
  SELECT * FROM pod_usage
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
)
SELECT cluster_id, namespace, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS samples,
       avg(cpu_m) AS mean_cpu_m, max(cpu_m) AS peak_cpu_m, avg(mem_mi) AS mean_mem_mi,
       max(mem_mi) AS peak_mem_mi, count(DISTINCT pod_id) AS pods
FROM s GROUP BY ALL
