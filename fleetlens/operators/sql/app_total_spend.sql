-- Pod cost plus token cost per application.
WITH s AS (
  SELECT * FROM pod_usage WHERE duration_s > 0
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), u AS (
  SELECT s.cluster_id, s.app,
         sum(s.duration_s * coalesce(greatest(s.req_cpu_m, s.cpu_m), 0) * k.cpu_price
             + s.duration_s * coalesce(greatest(s.req_mem_mi, s.mem_mi), 0) * k.mem_price) AS usage_cost
  FROM s JOIN clusters k USING (cluster_id) GROUP BY ALL
), calls AS (
  SELECT cluster_id, app, lower(trim(model)) AS model, prompt_tokens, completion_tokens FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), t AS (
  SELECT cluster_id, app,
         coalesce(sum(CASE model WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END), 0) AS token_cost
  FROM calls GROUP BY ALL
)
SELECT cluster_id, app, CAST(coalesce(usage_cost, 0) AS BIGINT) AS usage_cost,
       CAST(coalesce(token_cost, 0) AS BIGINT) AS token_cost,
       CAST(coalesce(usage_cost, 0) + coalesce(token_cost, 0) AS BIGINT) AS total_cost
FROM u FULL OUTER JOIN t USING (cluster_id, app)
