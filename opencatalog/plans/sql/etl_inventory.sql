-- Pipelines feeding each published resource; resources without one kept.
WITH cfg AS (
  SELECT DISTINCT ON (config_id) config_id, lower(engine) AS engine, schedule, config_location, owner,
         lower(trim(package_name)) AS pk, lower(trim(resource_name)) AS rn
  FROM etl_configs ORDER BY config_id
), r AS (
  SELECT package_name, resource_id, name AS resource, coalesce(last_modified, created) AS last_touched,
         lower(trim(package_name)) AS rpk, lower(trim(name)) AS rrn
  FROM resources
  WHERE state = 'active' AND NOT coalesce(is_datastore_cache_file, false) AND package_name <> 'tags'
)
SELECT r.package_name, r.resource_id, r.resource, c.config_id, c.engine, c.schedule, c.config_location,
       c.owner, r.last_touched
FROM r LEFT JOIN cfg c ON r.rpk = c.pk AND (c.rn IS NULL OR r.rrn = c.rn)
