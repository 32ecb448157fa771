-- Monthly NAT cost per account and mode, with the saving if gateways were instances.
WITH n AS (
  SELECT account_id, CASE WHEN coalesce(enable_nat_instance, true) THEN 'instance' WHEN coalesce(enable_nat_gateway, false) THEN 'gateway' ELSE 'none' END AS nat_mode FROM networks
), p AS (
  SELECT *, CASE nat_mode WHEN 'instance' THEN 1500000000 WHEN 'gateway' THEN 32000000000 ELSE 0 END AS price FROM n
)
SELECT account_id, nat_mode, count(*) AS networks, CAST(sum(price) AS BIGINT) AS monthly_cost,
       count(*) FILTER (WHERE nat_mode = 'gateway') * 30500000000 AS saving_if_instance
FROM p GROUP BY GROUPING SETS ((account_id, nat_mode), (account_id))
