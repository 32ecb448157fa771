-- Namespace days costing more than twice their mean over the seven days before.
WITH s AS (
  SELECT * FROM pod_usage WHERE duration_s > 0
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), d AS (
  SELECT s.cluster_id, s.namespace, CAST(s.ts AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(sum(s.duration_s * coalesce(greatest(s.req_cpu_m, s.cpu_m), 0) * k.cpu_price
                + s.duration_s * coalesce(greatest(s.req_mem_mi, s.mem_mi), 0) * k.mem_price) AS BIGINT) AS cost
  FROM s JOIN clusters k USING (cluster_id) GROUP BY ALL
), w AS (
  SELECT *, avg(cost) OVER win AS trailing_mean, count(*) OVER win AS trailing_days
  FROM d WINDOW win AS (PARTITION BY cluster_id, namespace ORDER BY day
                        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT * FROM w WHERE trailing_mean IS NOT NULL AND cost > 2.0 * trailing_mean
