-- Twenty agent runs with the most tokens.
WITH calls AS (
  SELECT * REPLACE (lower(trim(model)) AS model, lower(trim(status)) AS status),
         lower(trim(status)) <> 'ok' AS failed,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), r AS (
  SELECT run_id, max(cluster_id) AS cluster_id, max(app) AS app, count(*) AS calls,
         CAST(sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)) AS BIGINT) AS tokens
  FROM calls WHERE run_id IS NOT NULL GROUP BY run_id
)
SELECT CAST(rank AS INTEGER) AS rank, run_id, cluster_id, app, calls, tokens FROM (
  SELECT *, row_number() OVER (ORDER BY tokens DESC, run_id) AS rank FROM r
) WHERE rank <= 20
