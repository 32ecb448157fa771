-- Latest deployed revision of each call's application at call time.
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
  SELECT c.call_id, c.ts, c.cluster_id, c.app, d.revision, d.deployed_at,
         row_number() OVER (PARTITION BY c.call_id ORDER BY d.deployed_at DESC NULLS LAST, d.event_id DESC) AS rn
  FROM calls c LEFT JOIN dep d ON d.cluster_id = c.cluster_id AND d.app = c.app AND d.deployed_at <= c.ts
)
SELECT call_id, ts, cluster_id, app, revision, deployed_at FROM m WHERE rn = 1
