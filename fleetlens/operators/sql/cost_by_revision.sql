-- Calls, failure rate, cost and p95 latency per deployed revision.
WITH calls AS (
  SELECT * REPLACE (lower(trim(model)) AS model, lower(trim(status)) AS status),
         lower(trim(status)) <> 'ok' AS failed,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), dep AS (
  SELECT cluster_id, app, ts AS deployed_at, revision, event_id FROM sync_log WHERE phase = 'Succeeded'
), m AS (
  SELECT c.*, d.revision,
         row_number() OVER (PARTITION BY c.call_id ORDER BY d.deployed_at DESC NULLS LAST, d.event_id DESC) AS rn
  FROM calls c LEFT JOIN dep d ON d.cluster_id = c.cluster_id AND d.app = c.app AND d.deployed_at <= c.ts
), a AS (SELECT * FROM m WHERE rn = 1),
r AS (
  SELECT cluster_id, app, revision, latency_ms,
         row_number() OVER (PARTITION BY cluster_id, app, revision ORDER BY latency_ms) AS pos,
         count(*) OVER (PARTITION BY cluster_id, app, revision) AS n
  FROM a WHERE latency_ms IS NOT NULL
), p AS (
  SELECT cluster_id, app, revision, min(latency_ms) FILTER (WHERE pos * 100 >= 95 * n) AS p95_ms
  FROM r GROUP BY ALL
), g AS (
  SELECT cluster_id, app, revision, count(*) AS calls,
         CAST(count(*) FILTER (WHERE failed) AS DOUBLE) / count(*) AS failure_rate,
         CAST(sum(cost) AS BIGINT) AS cost
  FROM a GROUP BY ALL
)
SELECT g.*, p.p95_ms FROM g LEFT JOIN p ON p.cluster_id = g.cluster_id AND p.app = g.app
  AND p.revision IS NOT DISTINCT FROM g.revision
