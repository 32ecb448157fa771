-- Network counter increase and per-second rate between consecutive samples of each pod.
WITH s AS (
  SELECT * FROM pod_usage
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), l AS (
  SELECT sample_id, pod_id, ts, net_bytes_total AS v,
         lag(net_bytes_total) OVER w AS pv, lag(ts) OVER w AS pts
  FROM s WINDOW w AS (PARTITION BY pod_id ORDER BY ts, sample_id)
), x AS (
  SELECT sample_id, pod_id, ts,
         CASE WHEN pv IS NULL THEN NULL WHEN v < pv THEN v ELSE v - pv END AS increase,
         (epoch_us(ts) - epoch_us(pts)) / 1e6 AS seconds
  FROM l
)
SELECT sample_id, pod_id, ts, increase, seconds,
       CASE WHEN seconds <> 0 THEN increase / seconds END AS rate_bps
FROM x
