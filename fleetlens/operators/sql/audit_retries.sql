-- Sync retries earlier than the backoff allows or beyond the limit of five.
WITH a AS (
  SELECT op_id, ts, row_number() OVER w - 1 AS retry, lag(ts) OVER w AS prev_ts
  FROM sync_log WHERE op_id IS NOT NULL
  WINDOW w AS (PARTITION BY op_id ORDER BY attempt, ts, event_id)
), r AS (
  SELECT op_id, CAST(retry AS INTEGER) AS retry, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_s,
         CAST(least(30 * pow(2, retry - 1), 120) AS BIGINT) AS due_s
  FROM a WHERE retry >= 1
)
SELECT *, gap_s < due_s AS early, retry > 5 AS over_limit FROM r WHERE gap_s < due_s OR retry > 5
