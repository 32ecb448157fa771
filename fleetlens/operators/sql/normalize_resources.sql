-- Container requests and limits as millicores and bytes, with malformed and over-limit flags.
WITH c AS (
  SELECT pod_id, unnest(containers, recursive := true) FROM pods
), q AS (
  SELECT pod_id, name AS container, req_cpu, lim_cpu, req_mem, lim_mem,
         regexp_replace(req_cpu, '^\s+|\s+$', '', 'g') AS rc, regexp_replace(lim_cpu, '^\s+|\s+$', '', 'g') AS lc,
         regexp_replace(req_mem, '^\s+|\s+$', '', 'g') AS rm, regexp_replace(lim_mem, '^\s+|\s+$', '', 'g') AS lm
  FROM c
), v AS (
  SELECT *,
    CASE WHEN regexp_matches(rc, '^(\d+(?:\.\d*)?|\.\d+)(m?)$') THEN TRY_CAST(floor(CAST(regexp_extract(rc, '^(\d+(?:\.\d*)?|\.\d+)(m?)$', 1) AS DECIMAL(38,9)) * CASE WHEN regexp_extract(rc, '^(\d+(?:\.\d*)?|\.\d+)(m?)$', 2) = 'm' THEN 1 ELSE 1000 END) AS BIGINT) END AS req_cpu_m,
    CASE WHEN regexp_matches(lc, '^(\d+(?:\.\d*)?|\.\d+)(m?)$') THEN TRY_CAST(floor(CAST(regexp_extract(lc, '^(\d+(?:\.\d*)?|\.\d+)(m?)$', 1) AS DECIMAL(38,9)) * CASE WHEN regexp_extract(lc, '^(\d+(?:\.\d*)?|\.\d+)(m?)$', 2) = 'm' THEN 1 ELSE 1000 END) AS BIGINT) END AS lim_cpu_m,
    CASE WHEN regexp_matches(rm, '^(\d+(?:\.\d*)?|\.\d+)(Ki|Mi|Gi|Ti|K|M|G|T)?$') THEN TRY_CAST(floor(CAST(regexp_extract(rm, '^(\d+(?:\.\d*)?|\.\d+)(Ki|Mi|Gi|Ti|K|M|G|T)?$', 1) AS DECIMAL(38,9)) * CAST(map {'': 1, 'K': 1000, 'M': 1000000, 'G': 1000000000, 'T': 1000000000000, 'Ki': 1024, 'Mi': 1048576, 'Gi': 1073741824, 'Ti': 1099511627776}[regexp_extract(rm, '^(\d+(?:\.\d*)?|\.\d+)(Ki|Mi|Gi|Ti|K|M|G|T)?$', 2)] AS DECIMAL(38,0))) AS BIGINT) END AS req_mem_bytes,
    CASE WHEN regexp_matches(lm, '^(\d+(?:\.\d*)?|\.\d+)(Ki|Mi|Gi|Ti|K|M|G|T)?$') THEN TRY_CAST(floor(CAST(regexp_extract(lm, '^(\d+(?:\.\d*)?|\.\d+)(Ki|Mi|Gi|Ti|K|M|G|T)?$', 1) AS DECIMAL(38,9)) * CAST(map {'': 1, 'K': 1000, 'M': 1000000, 'G': 1000000000, 'T': 1000000000000, 'Ki': 1024, 'Mi': 1048576, 'Gi': 1073741824, 'Ti': 1099511627776}[regexp_extract(lm, '^(\d+(?:\.\d*)?|\.\d+)(Ki|Mi|Gi|Ti|K|M|G|T)?$', 2)] AS DECIMAL(38,0))) AS BIGINT) END AS lim_mem_bytes
  FROM q
)
SELECT pod_id, container, req_cpu_m, lim_cpu_m, req_mem_bytes, lim_mem_bytes,
       (req_cpu IS NOT NULL AND req_cpu_m IS NULL) OR (lim_cpu IS NOT NULL AND lim_cpu_m IS NULL)
       OR (req_mem IS NOT NULL AND req_mem_bytes IS NULL) OR (lim_mem IS NOT NULL AND lim_mem_bytes IS NULL) AS malformed,
       coalesce(req_cpu_m > lim_cpu_m, false) OR coalesce(req_mem_bytes > lim_mem_bytes, false) AS req_over_limit
FROM v
