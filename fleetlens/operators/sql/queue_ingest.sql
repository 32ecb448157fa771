-- Valid queue-depth samples, the earliest copy per sample_id.
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM queue_samples
WHERE coalesce(depth >= 0, false) AND NOT coalesce(replicas < 0, false)
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at,
  length(to_json(queue_samples)) - length(replace(to_json(queue_samples), ':null', ''))) = 1
