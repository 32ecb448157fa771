-- Declared node labels, node taints and port mappings of every cluster.
WITH sl AS (SELECT cluster_id, servers_count, unnest(map_entries(server_node_labels), recursive := true) FROM clusters),
al AS (SELECT cluster_id, agents_count, unnest(map_entries(agent_node_labels), recursive := true) FROM clusters),
st AS (SELECT cluster_id, servers_count, unnest(map_entries(server_node_taints), recursive := true) FROM clusters),
ep AS (SELECT cluster_id, unnest(extra_ports, recursive := true) FROM clusters)
SELECT cluster_id, 'label' AS item, 'server' AS role, key, value, NULL::VARCHAR AS effect, 'server-0' AS target_node,
       servers_count - 1 AS uncovered_nodes, NULL::BIGINT AS host_port, NULL::BIGINT AS container_port, NULL::VARCHAR AS protocol, NULL::VARCHAR AS error FROM sl
UNION ALL
SELECT cluster_id, 'label', 'agent', key, value, NULL, 'agent-0', agents_count - 1, NULL, NULL, NULL, NULL FROM al
UNION ALL
SELECT cluster_id, 'taint', 'server', key,
       CASE WHEN contains(value, ':') THEN substr(value, 1, strpos(value, ':') - 1) ELSE value END,
       CASE WHEN contains(value, ':') THEN substr(value, strpos(value, ':') + 1) END,
       'server-0', servers_count - 1, NULL, NULL, NULL, CASE WHEN NOT contains(value, ':') THEN 'missing_effect' END FROM st
UNION ALL
SELECT cluster_id, 'port', NULL, NULL, NULL, NULL, NULL, NULL, coalesce(http_port, 8080), 80, 'tcp', NULL FROM clusters
UNION ALL
SELECT cluster_id, 'port', NULL, NULL, NULL, NULL, NULL, NULL, coalesce(https_port, 8443), 443, 'tcp', NULL FROM clusters
UNION ALL
SELECT cluster_id, 'port', NULL, NULL, NULL, NULL, NULL, NULL, host_port, container_port, coalesce(protocol, 'tcp'), NULL FROM ep
