-- Pods placed against their selector or an untolerated NoSchedule taint, and unsatisfiable selectors.
WITH n AS (
  SELECT cluster_id, x.node_id, coalesce(x.labels, MAP {}::MAP(VARCHAR, VARCHAR)) AS labels, coalesce(x.taints, []) AS taints
  FROM (SELECT cluster_id, unnest(nodes) AS x FROM clusters)
), p AS (
  SELECT pod_id, cluster_id, node_id, node_selector, coalesce(tolerations, []) AS tolerations,
         coalesce(cardinality(node_selector) > 0, false) AS has_sel
  FROM pods WHERE node_id IS NULL OR node_id IN (SELECT node_id FROM n)
), placed AS (
  SELECT p.*, n.labels, n.taints FROM p JOIN n ON n.node_id = p.node_id
)
SELECT pod_id, cluster_id, node_id, 'selector_mismatch' AS finding FROM placed
WHERE has_sel AND NOT list_bool_and([coalesce(labels[e.key] = e.value, false) FOR e IN map_entries(node_selector)])
UNION ALL
SELECT pod_id, cluster_id, node_id, 'untolerated_taint' FROM placed
WHERE list_bool_or([x.effect = 'NoSchedule' AND NOT coalesce(list_bool_or([t.key = x.key AND (t.operator = 'Exists' OR t.value = x.value)
        AND (t.effect IS NULL OR t.effect = 'NoSchedule') FOR t IN tolerations]), false) FOR x IN taints])
UNION ALL
SELECT pod_id, cluster_id, node_id, 'unsatisfiable_selector' FROM p
WHERE has_sel AND NOT EXISTS (
  SELECT 1 FROM n WHERE n.cluster_id = p.cluster_id
    AND list_bool_and([coalesce(n.labels[e.key] = e.value, false) FOR e IN map_entries(p.node_selector)]))
