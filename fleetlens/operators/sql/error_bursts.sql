-- Calls whose trailing one-hour window of their application has at least 5 calls, over half failing.
WITH calls AS (
  SELECT * REPLACE (lower(trim(model)) AS model, lower(trim(status)) AS status),
         lower(trim(status)) <> 'ok' AS failed,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), w AS (
  SELECT call_id, cluster_id, app, ts,
         count(*) OVER win AS window_calls, count(*) FILTER (WHERE failed) OVER win AS window_failures
  FROM calls
  WINDOW win AS (PARTITION BY cluster_id, app ORDER BY epoch_us(ts) RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
)
SELECT * FROM w WHERE window_calls >= 5 AND window_failures > 0.5 * window_calls
