-- Five most frequent error first lines per application.
WITH c AS (
  SELECT * FROM llm_calls WHERE error IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1
), m AS (
  SELECT cluster_id, app,
         regexp_replace(regexp_extract(error, '^([^\r\n]*)', 1), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS message
  FROM c
), g AS (SELECT cluster_id, app, message, count(*) AS calls FROM m GROUP BY ALL)
SELECT cluster_id, app, CAST(rank AS INTEGER) AS rank, message, calls FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id, app ORDER BY calls DESC, message) AS rank FROM g
) WHERE rank <= 5
