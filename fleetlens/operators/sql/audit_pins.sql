-- Image and chart version pins: class, uses and distinct versions per component.
WITH img AS (
  SELECT unnest(containers, recursive := true) FROM pods
), pins AS (
  SELECT 'image' AS kind,
         CASE WHEN contains(image, '@') THEN split_part(image, '@', 1)
              WHEN regexp_matches(image, ':[^:/]*$') THEN regexp_extract(image, '^(.*):[^:/]*$', 1)
              ELSE image END AS component,
         CASE WHEN contains(image, '@') THEN substr(image, strpos(image, '@') + 1)
              WHEN regexp_matches(image, ':[^:/]*$') THEN regexp_extract(image, ':([^:/]*)$', 1) END AS version
  FROM img WHERE image IS NOT NULL
  UNION ALL
  SELECT 'chart', trim(helm_chart), trim(helm_version) FROM applications
  WHERE helm_chart IS NOT NULL AND NOT regexp_matches(helm_chart, '^\s*$')
), u AS (
  SELECT kind, component, version, count(*) AS uses FROM pins GROUP BY ALL
)
SELECT kind, component, version,
       CASE WHEN version IS NULL OR regexp_matches(version, '^\s*$') THEN 'missing'
            WHEN regexp_matches(version, '^sha256:[0-9a-fA-F]+$') OR regexp_matches(version, '^\d+\.\d+\.\d+$') THEN 'exact'
            WHEN version = 'latest' THEN 'floating'
            WHEN starts_with(version, '~>') OR starts_with(version, '^') OR starts_with(version, '>=')
                 OR contains(version, '*') OR list_contains(string_split(version, '.'), 'x') THEN 'range'
            ELSE 'exact' END AS pin_class,
       uses, count(version) OVER (PARTITION BY kind, component) AS distinct_versions
FROM u
