-- Snapshot history: one row per state_id, sensitive specs removed, namespace normalised.
WITH r AS (
  SELECT * FROM resource_states
  QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY
    length(to_json(resource_states)) - length(replace(to_json(resource_states), ':null', ''))) = 1
)
SELECT state_id, CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day, stack, cluster_id, side, app, kind,
       lower(trim(namespace)) AS namespace, name,
       CASE WHEN coalesce(sensitive, false) OR coalesce(kind = 'Secret', false) THEN NULL ELSE spec END AS spec,
       revision, coalesce(sensitive, false) OR coalesce(kind = 'Secret', false) AS sensitive, tags, module_tags
FROM r WHERE coalesce(side IN ('desired', 'live'), false)
