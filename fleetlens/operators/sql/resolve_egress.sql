-- NAT mode, shared address, default route, key pair and SSH rule of every network.
WITH n AS (SELECT *, CASE WHEN coalesce(enable_nat_instance, true) THEN 'instance' WHEN coalesce(enable_nat_gateway, false) THEN 'gateway' ELSE 'none' END AS nat_mode FROM networks)
SELECT network_id, account_id, nat_mode,
       nat_mode = 'gateway' OR (nat_mode = 'instance' AND coalesce(enable_nat_instance_eip, true)) AS shared_eip,
       nat_mode <> 'none' AND coalesce(enable_private_route_table, true) AS nat_route,
       CASE WHEN nat_mode = 'instance' AND coalesce(create_nat_key_pair, false) THEN name || '-nat-key'
            ELSE nullif(nat_key_pair_name, '') END AS key_name,
       nat_mode = 'instance' AND coalesce(enable_nat_ssh, false) AND nat_sg_id IS NOT NULL AS ssh_rule
FROM n
