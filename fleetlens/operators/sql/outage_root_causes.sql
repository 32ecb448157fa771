-- Evidence for the cause of each probe outage, from the 24 hours before it.
WITH p AS (
  SELECT * FROM probe_results WHERE probe IN ('readiness', 'liveness')
  QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY ingested_at) = 1
), r AS (
  SELECT *, sum(CAST(ok AS INT)) OVER (PARTITION BY pod_id, started_at, probe ORDER BY ts, probe_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM p
), outages AS (
  SELECT pod_id, started_at, probe, run, min(ts) AS start_ts FROM r WHERE NOT ok GROUP BY ALL HAVING count(*) >= 3
), o AS (
  SELECT x.pod_id, x.started_at, x.probe, x.start_ts, d.cluster_id, d.app, d.node_id
  FROM outages x LEFT JOIN pods d USING (pod_id)
), dep AS (
  SELECT o.pod_id, o.started_at, o.probe, o.start_ts, s.revision, s.ts
  FROM o JOIN sync_log s ON s.cluster_id = o.cluster_id AND s.app = o.app AND s.phase = 'Succeeded'
   AND s.ts BETWEEN o.start_ts - INTERVAL 24 HOUR AND o.start_ts
  QUALIFY row_number() OVER (PARTITION BY o.pod_id, o.started_at, o.probe, o.start_ts ORDER BY s.ts DESC, s.event_id DESC) = 1
), near AS (
  SELECT o.pod_id, o.started_at, o.probe, o.start_ts, count(DISTINCT n.pod_id) AS pods
  FROM o JOIN o n ON n.node_id = o.node_id AND n.pod_id <> o.pod_id
   AND n.start_ts BETWEEN o.start_ts - INTERVAL 24 HOUR AND o.start_ts GROUP BY ALL
)
SELECT o.*, dep.revision AS deployed_revision, dep.ts AS deployed_at, coalesce(near.pods, 0) AS node_pods_down,
       EXISTS (SELECT 1 FROM pod_usage u WHERE u.pod_id = o.pod_id
               AND u.ts BETWEEN o.start_ts - INTERVAL 24 HOUR AND o.start_ts
               AND (u.cpu_m >= u.lim_cpu_m OR u.mem_mi >= u.lim_mem_mi)) AS at_limit
FROM o LEFT JOIN dep USING (pod_id, started_at, probe, start_ts) LEFT JOIN near USING (pod_id, started_at, probe, start_ts)
