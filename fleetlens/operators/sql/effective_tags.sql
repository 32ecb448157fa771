-- Object tags merged with module tags, module winning, and the overridden keys.
WITH r AS (
  SELECT state_id, coalesce(tags, MAP {}::MAP(VARCHAR, VARCHAR)) AS t, coalesce(module_tags, MAP {}::MAP(VARCHAR, VARCHAR)) AS m
  FROM resource_states QUALIFY row_number() OVER (PARTITION BY state_id) = 1
)
SELECT state_id,
       map_from_entries(list_concat(list_filter(map_entries(t), lambda e: NOT list_contains(map_keys(m), e.key)), map_entries(m))) AS effective_tags,
       list_sort(list_filter(map_keys(t), lambda k: list_contains(map_keys(m), k))) AS overridden_keys
FROM r
