-- Most common requests against p95 use per application.
WITH s AS (
  SELECT * FROM pod_usage
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), apps AS (SELECT DISTINCT cluster_id, app FROM s),
rc AS (
  SELECT cluster_id, app, req_cpu_m FROM (SELECT cluster_id, app, req_cpu_m, count(*) AS n FROM s WHERE req_cpu_m IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY cluster_id, app ORDER BY n DESC, req_cpu_m DESC) = 1
), rm AS (
  SELECT cluster_id, app, req_mem_mi FROM (SELECT cluster_id, app, req_mem_mi, count(*) AS n FROM s WHERE req_mem_mi IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY cluster_id, app ORDER BY n DESC, req_mem_mi DESC) = 1
), pc AS (
  SELECT cluster_id, app, min(cpu_m) AS p95_cpu_m FROM (
    SELECT cluster_id, app, cpu_m, row_number() OVER (PARTITION BY cluster_id, app ORDER BY cpu_m) AS pos,
           count(*) OVER (PARTITION BY cluster_id, app) AS n FROM s WHERE cpu_m IS NOT NULL)
  WHERE pos * 100 >= 95 * n GROUP BY ALL
), pm AS (
  SELECT cluster_id, app, min(mem_mi) AS p95_mem_mi FROM (
    SELECT cluster_id, app, mem_mi, row_number() OVER (PARTITION BY cluster_id, app ORDER BY mem_mi) AS pos,
           count(*) OVER (PARTITION BY cluster_id, app) AS n FROM s WHERE mem_mi IS NOT NULL)
  WHERE pos * 100 >= 95 * n GROUP BY ALL
)
SELECT a.cluster_id, a.app, rc.req_cpu_m, pc.p95_cpu_m,
       CAST(pc.p95_cpu_m AS DOUBLE) / nullif(rc.req_cpu_m, 0) AS cpu_headroom,
       rm.req_mem_mi, pm.p95_mem_mi,
       CAST(pm.p95_mem_mi AS DOUBLE) / nullif(rm.req_mem_mi, 0) AS mem_headroom
FROM apps a LEFT JOIN rc USING (cluster_id, app) LEFT JOIN rm USING (cluster_id, app)
LEFT JOIN pc USING (cluster_id, app) LEFT JOIN pm USING (cluster_id, app)
