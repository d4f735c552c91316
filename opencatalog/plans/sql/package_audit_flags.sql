-- One row per delivery package with one flag per audit check.
WITH c AS (
  SELECT package_id,
         CASE lower(refresh_rate) WHEN 'daily' THEN 1 WHEN 'weekly' THEN 7 WHEN 'bi-weekly' THEN 14
              WHEN 'monthly' THEN 30 WHEN 'quarterly' THEN 91 WHEN 'semi-annually' THEN 182
              WHEN 'annually' THEN 365 END AS t,
         CASE WHEN regexp_full_match(last_refreshed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?)?')
              THEN try_cast(replace(last_refreshed, 'T', ' ') AS TIMESTAMP) END AS last_ts
  FROM packages WHERE site = 'delivery' AND state = 'active' AND NOT coalesce(is_retired, false)
), stale AS (
  SELECT DISTINCT package_id FROM c WHERE t IS NOT NULL AND last_ts IS NOT NULL
    AND floor(date_diff('microsecond', last_ts, TIMESTAMP '2025-01-01 00:00:00') / 86400000000.0) > t
), latest AS (
  SELECT resource_id, max(extract_date) AS d FROM permit_extract GROUP BY resource_id
), counted AS (
  SELECT e.resource_id, count(*) AS n FROM permit_extract e JOIN latest l
    ON e.resource_id = l.resource_id AND e.extract_date = l.d GROUP BY e.resource_id
), empty AS (
  SELECT DISTINCT r.package_id FROM resources r LEFT JOIN counted c ON c.resource_id = r.resource_id
  WHERE r.state = 'active' AND coalesce(r.datastore_active, false) AND coalesce(c.n, r.datastore_rows, 0) = 0
), rr AS (
  SELECT package_name, datastore_cache_last_update AS cache,
         CASE WHEN last_modified IS NOT NULL AND last_modified <> '' THEN last_modified ELSE created END AS ref
  FROM resources WHERE datastore_active
), tt AS (
  SELECT package_name, cache,
         CASE WHEN regexp_full_match(replace(substr(cache, 1, 19), 'T', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(substr(cache, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS cache_ts,
         CASE WHEN regexp_full_match(replace(substr(ref, 1, 19), 'T', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(substr(ref, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ref_ts
  FROM rr
), outdated AS (
  SELECT DISTINCT p.package_id FROM tt JOIN packages p ON p.name = tt.package_name AND p.site = 'delivery'
  WHERE coalesce(cache_ts < ref_ts, true)
), cfg AS (
  SELECT DISTINCT ON (config_id) config_id, lower(trim(package_name)) AS pk, lower(trim(resource_name)) AS rn
  FROM etl_configs ORDER BY config_id
), inv AS (
  SELECT r.package_id, r.resource_id, count(c.config_id) AS fed
  FROM resources r LEFT JOIN cfg c ON lower(trim(r.package_name)) = c.pk AND (c.rn IS NULL OR lower(trim(r.name)) = c.rn)
  WHERE r.state = 'active' AND NOT coalesce(r.is_datastore_cache_file, false) AND r.package_name <> 'tags'
  GROUP BY r.package_id, r.resource_id
), active_pk AS (SELECT DISTINCT package_id FROM resources WHERE state = 'active'),
no_pipe AS (
  SELECT a.package_id FROM active_pk a LEFT JOIN (SELECT package_id, sum(fed) AS fed FROM inv GROUP BY package_id) i
    USING (package_id) WHERE coalesce(i.fed, 0) = 0
)
SELECT p.package_id, p.name,
       p.package_id IN (SELECT package_id FROM stale) AS is_stale,
       p.package_id IN (SELECT package_id FROM empty) AS has_empty_table,
       p.package_id IN (SELECT package_id FROM outdated) AS export_outdated,
       p.package_id IN (SELECT package_id FROM no_pipe) AS no_pipeline
FROM packages p WHERE p.site = 'delivery'
