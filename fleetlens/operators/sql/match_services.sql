-- Pods selected by each live service and how many expose its target port.
WITH s AS (
  SELECT cluster_id, lower(trim(namespace)) AS namespace, name AS service,
         CAST(json_extract(spec, '$.selector') AS MAP(VARCHAR, VARCHAR)) AS selector,
         CAST(json_extract(spec, '$.targetPort') AS BIGINT) AS target_port
  FROM resource_states WHERE side = 'live' AND kind = 'Service'
  QUALIFY row_number() OVER (PARTITION BY cluster_id, lower(trim(namespace)), name ORDER BY snapshot_ts DESC, state_id DESC) = 1
), s2 AS (SELECT *, CAST(coalesce(cardinality(selector), 0) AS INTEGER) AS selector_size FROM s),
m AS (
  SELECT s2.cluster_id, s2.namespace, s2.service, p.pod_id, list_contains(p.ports, s2.target_port) AS exposes
  FROM s2 JOIN pods p ON p.cluster_id = s2.cluster_id AND p.namespace = s2.namespace
  WHERE s2.selector_size > 0 AND list_bool_and([coalesce(p.labels[e.key] = e.value, false) FOR e IN map_entries(s2.selector)])
)
SELECT s2.cluster_id, s2.namespace, s2.service, s2.selector_size, s2.target_port,
       count(DISTINCT m.pod_id) AS matched_pods, count(DISTINCT m.pod_id) FILTER (WHERE m.exposes) AS exposing_pods
FROM s2 LEFT JOIN m ON m.cluster_id = s2.cluster_id AND m.namespace = s2.namespace AND m.service = s2.service
GROUP BY ALL
