-- Calls served, and failed, by a pod during each of its probe outages.
WITH p AS (
  SELECT * FROM probe_results WHERE probe IN ('readiness', 'liveness')
  QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY ingested_at) = 1
), r AS (
  SELECT *, sum(CAST(ok AS INT)) OVER (PARTITION BY pod_id, started_at, probe ORDER BY ts, probe_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM p
), f AS (
  SELECT *, row_number() OVER (PARTITION BY pod_id, started_at, probe, run ORDER BY ts, probe_id) AS n
  FROM r WHERE NOT ok
), runs AS (
  SELECT pod_id, started_at, probe, run, count(*) AS failures, min(ts) AS start_ts,
         min(ts) FILTER (WHERE n = 3) AS tripped_at
  FROM f GROUP BY ALL HAVING count(*) >= 3
), outages AS (
  SELECT runs.*, o.ts AS recovered_at FROM runs LEFT JOIN r o
    ON o.ok AND o.pod_id = runs.pod_id AND o.started_at = runs.started_at AND o.probe = runs.probe
   AND o.run = runs.run + 1
), c AS (
  SELECT * FROM llm_calls QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
)
SELECT o.pod_id, o.started_at, o.probe, o.start_ts, o.recovered_at, count(c.call_id) AS calls,
       count(c.call_id) FILTER (WHERE lower(trim(c.status)) <> 'ok') AS failed_calls
FROM outages o LEFT JOIN c ON c.pod_id = o.pod_id AND c.ts >= o.start_ts
  AND (o.recovered_at IS NULL OR c.ts <= o.recovered_at)
GROUP BY ALL
