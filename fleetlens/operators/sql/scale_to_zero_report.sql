-- Idle replica time, unserved backlog, overload and wake-ups per queue.
WITH q AS (
  SELECT *, coalesce((epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 1e6, 0.0) AS hold,
         lag(replicas) OVER w AS prev_replicas
  FROM queue_samples WHERE depth IS NOT NULL
  WINDOW w AS (PARTITION BY cluster_id, queue_name ORDER BY ts, sample_id)
)
SELECT cluster_id, queue_name,
       coalesce(sum(hold * replicas) FILTER (WHERE depth = 0), 0.0) AS idle_replica_s,
       coalesce(sum(hold) FILTER (WHERE depth > 0 AND replicas = 0), 0.0) AS backlog_no_replica_s,
       coalesce(sum(hold) FILTER (WHERE depth > replicas * 5), 0.0) AS overloaded_s,
       count(*) FILTER (WHERE replicas > 0 AND prev_replicas = 0) AS wakeups
FROM q GROUP BY ALL
