-- Which agent step follows which, per application.
WITH c AS (
  SELECT *, coalesce(step, '') AS s, lower(trim(status)) <> 'ok' AS failed FROM llm_calls
  WHERE run_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), o AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id, app, run_id ORDER BY step_index NULLS LAST, ts, call_id) AS n
  FROM c
), t AS (
  SELECT app, NULL AS from_step, s AS to_step, false AS failed, NULL::DOUBLE AS gap_s FROM o WHERE n = 1
  UNION ALL
  SELECT a.app, a.s, b.s, a.failed, (epoch_us(b.ts) - epoch_us(a.ts)) / 1e6
  FROM o a LEFT JOIN o b ON b.cluster_id = a.cluster_id AND b.app = a.app AND b.run_id = a.run_id AND b.n = a.n + 1
)
SELECT app, from_step, to_step, count(*) AS transitions, count(*) FILTER (WHERE failed) AS after_failure,
       count(*) / sum(count(*)) OVER (PARTITION BY app, from_step) AS share, quantile_disc(gap_s, 0.5) AS median_gap_s
FROM t GROUP BY app, from_step, to_step
