-- Calls, failures, tokens, cost and discrete latency percentiles per model and day.
WITH calls AS (
  SELECT * REPLACE (lower(trim(model)) AS model, lower(trim(status)) AS status),
         lower(trim(status)) <> 'ok' AS failed,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), d AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM calls
), r AS (
  SELECT model, day, latency_ms, row_number() OVER (PARTITION BY model, day ORDER BY latency_ms) AS pos,
         count(*) OVER (PARTITION BY model, day) AS n
  FROM d WHERE latency_ms IS NOT NULL
), p AS (
  SELECT model, day, min(latency_ms) FILTER (WHERE pos * 100 >= 50 * n) AS p50_ms,
         min(latency_ms) FILTER (WHERE pos * 100 >= 95 * n) AS p95_ms,
         min(latency_ms) FILTER (WHERE pos * 100 >= 99 * n) AS p99_ms
  FROM r GROUP BY ALL
)
SELECT model, day, count(*) AS calls, count(*) FILTER (WHERE failed) AS failures,
       CAST(sum(prompt_tokens) AS BIGINT) AS prompt_tokens, CAST(sum(completion_tokens) AS BIGINT) AS completion_tokens,
       CAST(sum(cost) AS BIGINT) AS cost, any_value(p.p50_ms) AS p50_ms, any_value(p.p95_ms) AS p95_ms,
       any_value(p.p99_ms) AS p99_ms
FROM d LEFT JOIN p USING (model, day) GROUP BY model, day
