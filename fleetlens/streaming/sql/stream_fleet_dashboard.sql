-- Usage, cost and LLM calls per cluster and hour.
WITH s AS (
  SELECT * FROM pod_usage QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), u AS (
  SELECT s.cluster_id, date_trunc('hour', s.ts AT TIME ZONE 'UTC') AS h, count(DISTINCT pod_id) AS pods,
         sum(coalesce(cpu_m, 0) * duration_s) AS cpu_m_s, sum(coalesce(mem_mi, 0) * duration_s) AS mem_mi_s,
         coalesce(sum(duration_s * coalesce(greatest(req_cpu_m, cpu_m), 0) * k.cpu_price
                      + duration_s * coalesce(greatest(req_mem_mi, mem_mi), 0) * k.mem_price), 0) AS usage_cost
  FROM s LEFT JOIN clusters k USING (cluster_id) WHERE duration_s > 0 GROUP BY ALL
), l AS (
  SELECT *, lower(trim(model)) AS m FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), c AS (
  SELECT cluster_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AS h, count(*) AS calls,
         count(*) FILTER (WHERE lower(trim(status)) <> 'ok') AS failures,
         sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)) AS tokens,
         coalesce(sum(CASE m WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                             WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END), 0) AS token_cost
  FROM l GROUP BY ALL
)
SELECT cluster_id, h AT TIME ZONE 'UTC' AS hour, coalesce(pods, 0) AS pods, CAST(coalesce(cpu_m_s, 0) AS BIGINT) AS cpu_m_s,
       CAST(coalesce(mem_mi_s, 0) AS BIGINT) AS mem_mi_s, CAST(coalesce(usage_cost, 0) AS BIGINT) AS usage_cost,
       coalesce(calls, 0) AS calls, coalesce(failures, 0) AS failures, CAST(coalesce(tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(token_cost, 0) AS BIGINT) AS token_cost
FROM u FULL JOIN c USING (cluster_id, h)
