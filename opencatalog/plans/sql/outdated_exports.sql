-- Packages whose download copies are missing or older than their table.
WITH r AS (
  SELECT package_name, datastore_cache_last_update AS cache,
         CASE WHEN last_modified IS NOT NULL AND last_modified <> '' THEN last_modified ELSE created END AS ref
  FROM resources WHERE datastore_active
), t AS (
  SELECT package_name, cache,
         CASE WHEN regexp_full_match(replace(substr(cache, 1, 19), 'T', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(substr(cache, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS cache_ts,
         CASE WHEN regexp_full_match(replace(substr(ref, 1, 19), 'T', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(substr(ref, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ref_ts
  FROM r
)
SELECT DISTINCT package_name FROM t
WHERE coalesce(cache_ts < ref_ts, true)
