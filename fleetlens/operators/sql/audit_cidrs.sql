-- Malformed ranges, subnets outside their network, overlapping subnets and overlapping peered networks.
WITH raw AS (
  SELECT network_id, 'net' AS side, NULL::BIGINT AS subnet_id, vpc_cidr AS x FROM networks
  UNION ALL
  SELECT network_id, 'sub', s.subnet_id, s.cidr FROM (SELECT network_id, unnest(subnets) AS s FROM networks)
), parts AS (
  SELECT *, coalesce(regexp_matches(x, '^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})/(\d{1,2})$'), false) AS form,
         string_split(replace(x, '/', '.'), '.') AS f
  FROM raw
), nums AS (
  SELECT network_id, side, subnet_id, form,
         CASE WHEN form THEN CAST(f[1] AS BIGINT) END AS o1, CASE WHEN form THEN CAST(f[2] AS BIGINT) END AS o2,
         CASE WHEN form THEN CAST(f[3] AS BIGINT) END AS o3, CASE WHEN form THEN CAST(f[4] AS BIGINT) END AS o4,
         CASE WHEN form THEN CAST(f[5] AS BIGINT) END AS pfx
  FROM parts
), b AS (
  SELECT network_id, side, subnet_id,
         coalesce(form AND o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255 AND pfx <= 32, false) AS ok,
         o1 * 16777216 + o2 * 65536 + o3 * 256 + o4 AS ip, CAST(pow(2, 32 - pfx) AS BIGINT) AS size
  FROM nums
), r AS (
  SELECT network_id, side, subnet_id, ok,
         CASE WHEN ok THEN (ip // size) * size END AS lo, CASE WHEN ok THEN (ip // size) * size + size - 1 END AS hi
  FROM b
), nets AS (SELECT * FROM r WHERE side = 'net'),
subs AS (
  SELECT s.*, n.ok AS vok, n.lo AS vlo, n.hi AS vhi FROM r s JOIN nets n ON n.network_id = s.network_id WHERE s.side = 'sub'
), e AS (
  SELECT DISTINCT least(network_id, p) AS a_id, greatest(network_id, p) AS b_id
  FROM (SELECT network_id, unnest([x.peer_network_id FOR x IN peerings]) AS p FROM networks) WHERE p <> network_id
)
SELECT DISTINCT * FROM (
  SELECT 'malformed' AS finding, network_id, NULL::BIGINT AS a_id, NULL::BIGINT AS b_id FROM nets WHERE NOT ok
  UNION ALL SELECT 'malformed', network_id, subnet_id, NULL FROM subs WHERE NOT ok
  UNION ALL SELECT 'outside_network', network_id, subnet_id, NULL FROM subs WHERE ok AND vok AND (lo < vlo OR hi > vhi)
  UNION ALL SELECT 'overlap', a.network_id, a.subnet_id, b.subnet_id FROM subs a JOIN subs b
    ON a.network_id = b.network_id AND a.subnet_id < b.subnet_id AND a.ok AND b.ok AND a.lo <= b.hi AND b.lo <= a.hi
  UNION ALL SELECT 'peer_overlap', e.a_id, e.a_id, e.b_id FROM e JOIN nets x ON x.network_id = e.a_id JOIN nets y ON y.network_id = e.b_id
    WHERE x.ok AND y.ok AND x.lo <= y.hi AND y.lo <= x.hi
)
