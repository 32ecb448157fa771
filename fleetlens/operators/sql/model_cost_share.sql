-- Token cost per application and model, with each model's share of the application's cost.
WITH calls AS (
  SELECT cluster_id, app, lower(trim(model)) AS model,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), g AS (SELECT cluster_id, app, model, count(*) AS calls, CAST(sum(cost) AS BIGINT) AS cost FROM calls GROUP BY ALL)
SELECT *, CAST(cost AS DOUBLE) / nullif(sum(cost) OVER (PARTITION BY cluster_id, app), 0) AS cost_share FROM g
