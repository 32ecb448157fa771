-- Power-of-two latency histograms of canary and stable calls per application.
WITH c AS (
  SELECT * FROM llm_calls QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), b AS (
  SELECT cluster_id, app, track,
         CASE WHEN latency_ms <= 0 THEN 0 ELSE CAST(pow(2, length(bin(latency_ms)) - 1) AS BIGINT) END AS bucket_lo_ms,
         CASE WHEN latency_ms <= 0 THEN 1 ELSE CAST(pow(2, length(bin(latency_ms))) AS BIGINT) END AS bucket_hi_ms
  FROM c WHERE track IN ('canary', 'stable') AND latency_ms IS NOT NULL
), g AS (SELECT cluster_id, app, track, bucket_lo_ms, bucket_hi_ms, count(*) AS calls FROM b GROUP BY ALL)
SELECT *, calls / sum(calls) OVER (PARTITION BY cluster_id, app, track) AS share FROM g
