-- Token cost of every call; unpriced models give NULL.
WITH calls AS (
  SELECT * REPLACE (lower(trim(model)) AS model, lower(trim(status)) AS status),
         lower(trim(status)) <> 'ok' AS failed,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
)
SELECT call_id, model, prompt_tokens, completion_tokens, CAST(cost AS BIGINT) AS cost,
       model IN ('small', 'large') AS priced
FROM calls
