-- Canary against stable per application.
WITH calls AS (
  SELECT * REPLACE (lower(trim(model)) AS model, lower(trim(status)) AS status),
         lower(trim(status)) <> 'ok' AS failed,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), t AS (
  SELECT * FROM calls WHERE track IN ('canary', 'stable')
), r AS (
  SELECT cluster_id, app, track, latency_ms,
         row_number() OVER (PARTITION BY cluster_id, app, track ORDER BY latency_ms) AS pos,
         count(*) OVER (PARTITION BY cluster_id, app, track) AS n
  FROM t WHERE latency_ms IS NOT NULL
), p AS (
  SELECT cluster_id, app, min(latency_ms) FILTER (WHERE track = 'canary' AND pos * 100 >= 95 * n) AS canary_p95_ms,
         min(latency_ms) FILTER (WHERE track = 'stable' AND pos * 100 >= 95 * n) AS stable_p95_ms
  FROM r GROUP BY ALL
), g AS (
  SELECT cluster_id, app, count(*) FILTER (WHERE track = 'canary') AS canary_calls,
         count(*) FILTER (WHERE track = 'stable') AS stable_calls,
         count(*) FILTER (WHERE track = 'canary' AND failed) AS cf,
         count(*) FILTER (WHERE track = 'stable' AND failed) AS sf
  FROM t GROUP BY ALL
), x AS (
  SELECT g.cluster_id, g.app, canary_calls, stable_calls,
         CAST(cf AS DOUBLE) / nullif(canary_calls, 0) AS canary_error_rate,
         CAST(sf AS DOUBLE) / nullif(stable_calls, 0) AS stable_error_rate,
         p.canary_p95_ms, p.stable_p95_ms
  FROM g LEFT JOIN p USING (cluster_id, app)
)
SELECT *, CASE WHEN canary_calls < 30 OR stable_calls < 30 THEN 'insufficient'
               WHEN coalesce(canary_error_rate - stable_error_rate > 0.02, false)
                 OR coalesce(canary_p95_ms > 1.2 * stable_p95_ms, false) THEN 'fail'
               ELSE 'pass' END AS verdict
FROM x
