-- Step trail, elapsed time, tokens, cost and first failed step of every agent run.
WITH calls AS (
  SELECT * REPLACE (lower(trim(model)) AS model, lower(trim(status)) AS status),
         lower(trim(status)) <> 'ok' AS failed,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), o AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step_index NULLS LAST, ts, call_id) AS pos
  FROM calls WHERE run_id IS NOT NULL
)
SELECT run_id, max(cluster_id) AS cluster_id, max(app) AS app, list(step ORDER BY pos) AS steps,
       min(ts) AS started_at, CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000) AS BIGINT) AS elapsed_ms,
       count(*) AS calls, CAST(sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)) AS BIGINT) AS tokens,
       CAST(coalesce(sum(cost), 0) AS BIGINT) AS cost, count(*) FILTER (WHERE cost IS NULL) = 0 AS cost_complete,
       (list(step ORDER BY pos) FILTER (WHERE failed))[1] AS first_failed_step
FROM o GROUP BY run_id
