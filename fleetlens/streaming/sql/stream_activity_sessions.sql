-- Busy sessions per application: calls whose 30-minute spans overlap.
WITH calls AS (
  SELECT * REPLACE (lower(trim(model)) AS model, lower(trim(status)) AS status),
         lower(trim(status)) <> 'ok' AS failed,
         CASE lower(trim(model)) WHEN 'small' THEN prompt_tokens * 100 + completion_tokens * 400
                                 WHEN 'large' THEN prompt_tokens * 1000 + completion_tokens * 4000 END AS cost
  FROM llm_calls
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), o AS (
  SELECT cluster_id, app, ts, lag(ts) OVER (PARTITION BY cluster_id, app ORDER BY ts) AS prev FROM calls
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY cluster_id, app ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT cluster_id, app, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS calls
FROM g GROUP BY cluster_id, app, sid
