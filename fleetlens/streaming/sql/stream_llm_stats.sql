-- Calls, failures, tokens and cost per model in hourly windows.
WITH calls AS (
  SELECT * REPLACE (lower(trim(model)) AS model, lower(trim(status)) AS status),
         lower(trim(status)) <> 'ok' AS failed,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), h AS (SELECT *, date_trunc('hour', ts AT TIME ZONE 'UTC') AS ws FROM calls)
SELECT model, ws AT TIME ZONE 'UTC' AS window_start, (ws + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS calls, count(*) FILTER (WHERE failed) AS failures,
       CAST(sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)) AS BIGINT) AS tokens,
       CAST(sum(cost) AS BIGINT) AS cost
FROM h GROUP BY ALL
