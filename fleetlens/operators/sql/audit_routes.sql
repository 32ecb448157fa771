-- Expected default routes against observed ones: missing, wrong target or conflicting claims.
WITH n AS (
  SELECT *, CASE WHEN coalesce(enable_nat_instance, true) THEN 'instance' WHEN coalesce(enable_nat_gateway, false) THEN 'gateway' ELSE 'none' END AS nat_mode FROM networks
), g AS (
  SELECT *, nat_mode <> 'none' AND coalesce(enable_private_route_table, true) AS nat_route FROM n
), ex AS (
  SELECT network_id, rt.route_table_id, 'nat_' || nat_mode AS kind FROM (SELECT network_id, nat_mode, unnest(route_tables) AS rt FROM g WHERE nat_route) WHERE rt.tier = 'private'
  UNION ALL
  SELECT network_id, unnest(p.this_rts_ids), 'peering' FROM (SELECT network_id, unnest(peerings) AS p FROM g) WHERE coalesce(p.route_internet_via_peering, false)
), e AS (
  SELECT network_id, route_table_id, list_sort(list_distinct(list(kind))) AS kinds FROM ex GROUP BY ALL
), o AS (
  SELECT network_id, r.route_table_id, list_sort(list_distinct(list(r.target_kind))) AS seen
  FROM (SELECT network_id, unnest(routes) AS r FROM networks) WHERE r.destination_cidr = '0.0.0.0/0' GROUP BY ALL
), f AS (
  SELECT e.network_id, e.route_table_id,
         CASE WHEN len(kinds) > 1 THEN 'conflict' WHEN o.seen IS NULL THEN 'missing'
              WHEN NOT list_contains(o.seen, kinds[1]) THEN 'wrong_target' END AS finding,
         array_to_string(kinds, ',') AS expected_kind, array_to_string(o.seen, ',') AS observed_kind
  FROM e LEFT JOIN o ON o.network_id = e.network_id AND o.route_table_id = e.route_table_id
)
SELECT * FROM f WHERE finding IS NOT NULL
