-- Newest yearly CSV resource of the rain gauge package.
SELECT resource_id, name, CAST(regexp_replace(name, '[^0-9]', '', 'g') AS BIGINT) AS year
FROM resources
WHERE package_name = 'rain-gauge-precipitation' AND lower(format) = 'csv'
  AND regexp_replace(name, '[^0-9]', '', 'g') <> ''
ORDER BY CAST(regexp_replace(name, '[^0-9]', '', 'g') AS HUGEINT) DESC, resource_id
LIMIT 1
