-- Seconds to the first successful startup probe per pod start, against the 330 s budget.
WITH p AS (
  SELECT * FROM probe_results QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY ingested_at) = 1
), g AS (
  SELECT pod_id, started_at, min(ts) FILTER (WHERE probe = 'startup' AND ok) AS ready_at FROM p GROUP BY ALL
)
SELECT pod_id, started_at, (epoch_us(ready_at) - epoch_us(started_at)) / 1e6 AS seconds_to_ready,
       coalesce((epoch_us(ready_at) - epoch_us(started_at)) / 1e6 > 330, true) AS late
FROM g
