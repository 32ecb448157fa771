-- Rule violations of every application record, in a fixed order.
SELECT cluster_id, name, observed_at,
       list_filter([
         CASE WHEN target_namespace IS NULL OR regexp_matches(target_namespace, '^\s*$') THEN 'missing_namespace' END,
         CASE WHEN NOT coalesce(regexp_matches(name, '^[a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?$'), false) THEN 'invalid_name' END,
         CASE WHEN (helm_chart IS NULL OR regexp_matches(helm_chart, '^\s*$')) AND (path IS NULL OR regexp_matches(path, '^\s*$')) THEN 'missing_source' END,
         CASE WHEN count(*) OVER (PARTITION BY cluster_id, lower(trim(name)), observed_at) > 1 THEN 'duplicate_key' END
       ], lambda x: x IS NOT NULL) AS violations
FROM applications
