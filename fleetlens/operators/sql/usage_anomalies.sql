-- CPU samples more than three population standard deviations from their pod's mean.
WITH s AS (
  SELECT * FROM pod_usage WHERE cpu_m IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1
), st AS (
  SELECT pod_id, avg(cpu_m) AS pod_mean, stddev_pop(cpu_m) AS pod_sd FROM s GROUP BY pod_id
  HAVING count(*) >= 10 AND stddev_pop(cpu_m) > 0
)
SELECT * FROM (
  SELECT s.sample_id, s.pod_id, s.ts, s.cpu_m, st.pod_mean, st.pod_sd, (s.cpu_m - st.pod_mean) / st.pod_sd AS z
  FROM s JOIN st USING (pod_id)
) WHERE abs(z) > 3
