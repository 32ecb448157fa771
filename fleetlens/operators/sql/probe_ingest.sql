-- Valid probe outcomes, the earliest valid copy per probe_id.
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM probe_results
WHERE coalesce(probe IN ('startup', 'readiness', 'liveness'), false) AND NOT coalesce(ts < started_at, false)
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY ingested_at,
  length(to_json(probe_results)) - length(replace(to_json(probe_results), ':null', ''))) = 1
