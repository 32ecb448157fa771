-- Risky settings: SSH open to the world, privileged containers, Docker socket mounts, wildcard grants.
SELECT DISTINCT * FROM (
  SELECT 'ssh_open_world' AS rule, network_id AS entity_id, '0.0.0.0/0' AS detail FROM networks
  WHERE coalesce(enable_nat_ssh, false) AND coalesce(list_contains(ssh_allowed_cidrs, '0.0.0.0/0'), false)
  UNION ALL
  SELECT 'privileged_container', pod_id, c.name FROM (SELECT pod_id, unnest(containers) AS c FROM pods) WHERE coalesce(c.privileged, false)
  UNION ALL
  SELECT 'docker_socket', pod_id, '/var/run/docker.sock' FROM pods WHERE coalesce(list_contains(host_paths, '/var/run/docker.sock'), false)
  UNION ALL
  SELECT 'wildcard_namespace', cluster_id, p.project FROM (SELECT cluster_id, unnest(projects) AS p FROM clusters)
  WHERE coalesce(list_contains(p.target_namespaces, '*'), false)
)
