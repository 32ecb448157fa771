-- Outages, error bursts and failed syncs of a cluster that overlap or follow within five minutes.
WITH p AS (
  SELECT * FROM probe_results WHERE probe IN ('readiness', 'liveness')
  QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY ingested_at) = 1
), r AS (
  SELECT *, sum(CAST(ok AS INT)) OVER (PARTITION BY pod_id, started_at, probe ORDER BY ts, probe_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM p
), outages AS (
  SELECT pod_id, started_at, probe, run, min(ts) AS a, max(ts) AS last, first(cluster_id ORDER BY ts, probe_id) AS cluster_id
  FROM r WHERE NOT ok GROUP BY ALL HAVING count(*) >= 3
), calls AS (
  SELECT *, lower(trim(status)) <> 'ok' AS failed FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), w AS (
  SELECT cluster_id, app, ts, count(*) OVER win AS n, count(*) FILTER (WHERE failed) OVER win AS bad FROM calls
  WINDOW win AS (PARTITION BY cluster_id, app ORDER BY epoch_us(ts) RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
), alerts AS (
  SELECT x.cluster_id, d.app, 0 AS kind, x.a, coalesce(o.ts, x.last) AS b
  FROM outages x LEFT JOIN pods d ON d.pod_id = x.pod_id LEFT JOIN r o
    ON o.ok AND o.pod_id = x.pod_id AND o.started_at = x.started_at AND o.probe = x.probe AND o.run = x.run + 1
  UNION ALL SELECT cluster_id, app, 1, ts, ts FROM w WHERE n >= 5 AND bad > 0.5 * n
  UNION ALL SELECT cluster_id, app, 2, ts, ts FROM sync_log WHERE phase IN ('Failed', 'Error')
), u AS (
  SELECT *, max(b) OVER (PARTITION BY cluster_id ORDER BY a, b, kind, app ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM alerts
), g AS (
  SELECT *, sum(CAST(until IS NULL OR a > until + INTERVAL 5 MINUTE AS INT))
              OVER (PARTITION BY cluster_id ORDER BY a, b, kind, app ROWS UNBOUNDED PRECEDING) AS incident
  FROM u
)
SELECT cluster_id, min(a) AS started_at, max(b) AS ended_at,
       ['outage', 'error_burst', 'failed_sync'][first(kind ORDER BY a, kind) + 1] AS first_kind,
       count(*) FILTER (WHERE kind = 0) AS outages, count(*) FILTER (WHERE kind = 1) AS error_bursts,
       count(*) FILTER (WHERE kind = 2) AS failed_syncs,
       coalesce(list_sort(list_distinct(list(app) FILTER (WHERE app IS NOT NULL))), []) AS apps
FROM g GROUP BY cluster_id, incident
