-- Least-squares latency model per LLM model from prompt and completion tokens.
WITH calls AS (
  SELECT * REPLACE (lower(trim(model)) AS model, lower(trim(status)) AS status),
         lower(trim(status)) <> 'ok' AS failed,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), t AS (
  SELECT model, CAST(latency_ms AS DOUBLE) AS y, CAST(prompt_tokens AS DOUBLE) AS a,
         CAST(completion_tokens AS DOUBLE) AS b
  FROM calls WHERE status = 'ok' AND latency_ms IS NOT NULL AND prompt_tokens IS NOT NULL
    AND completion_tokens IS NOT NULL
), m AS (
  SELECT model, count(*) AS rows, avg(y) AS my, avg(a) AS ma, avg(b) AS mb, var_pop(a) AS vaa,
         var_pop(b) AS vbb, covar_pop(a, b) AS vab, covar_pop(a, y) AS vay, covar_pop(b, y) AS vby,
         var_pop(y) AS vyy
  FROM t GROUP BY model
), s AS (
  SELECT *, vaa * vbb - vab * vab AS det FROM m
), f AS (
  SELECT *, (vay * vbb - vby * vab) / det AS ba, (vby * vaa - vay * vab) / det AS bb
  FROM s WHERE rows >= 3 AND det > 1e-9 * vaa * vbb
)
SELECT model, my - ba * ma - bb * mb AS intercept, ba AS per_prompt_token, bb AS per_completion_token,
       CASE WHEN vyy > 0 THEN (ba * vay + bb * vby) / vyy END AS r2, rows
FROM f
