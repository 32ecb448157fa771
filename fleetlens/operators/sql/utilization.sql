-- Time-weighted use over request, p95 CPU and share of samples over the CPU limit.
WITH s AS (
  SELECT * FROM pod_usage WHERE duration_s > 0
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), r AS (
  SELECT cluster_id, app, cpu_m, row_number() OVER (PARTITION BY cluster_id, app ORDER BY cpu_m) AS pos,
         count(cpu_m) OVER (PARTITION BY cluster_id, app) AS n
  FROM s WHERE cpu_m IS NOT NULL
), p AS (
  SELECT cluster_id, app, min(cpu_m) AS p95_cpu_m FROM r WHERE pos * 100 >= 95 * n GROUP BY ALL
), a AS (
  SELECT cluster_id, app,
    CAST(sum(CASE WHEN cpu_m IS NOT NULL AND req_cpu_m IS NOT NULL THEN cpu_m * duration_s END) AS DOUBLE)
      / nullif(CAST(sum(CASE WHEN cpu_m IS NOT NULL AND req_cpu_m IS NOT NULL THEN req_cpu_m * duration_s END) AS DOUBLE), 0) AS cpu_ratio,
    CAST(sum(CASE WHEN mem_mi IS NOT NULL AND req_mem_mi IS NOT NULL THEN mem_mi * duration_s END) AS DOUBLE)
      / nullif(CAST(sum(CASE WHEN mem_mi IS NOT NULL AND req_mem_mi IS NOT NULL THEN req_mem_mi * duration_s END) AS DOUBLE), 0) AS mem_ratio,
    CAST(count(*) FILTER (WHERE cpu_m >= lim_cpu_m) AS DOUBLE)
      / nullif(count(*) FILTER (WHERE cpu_m IS NOT NULL AND lim_cpu_m IS NOT NULL), 0) AS over_limit_share
  FROM s GROUP BY ALL
)
SELECT a.cluster_id, a.app, a.cpu_ratio, a.mem_ratio, p.p95_cpu_m, a.over_limit_share
FROM a LEFT JOIN p USING (cluster_id, app)
