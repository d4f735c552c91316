-- Active table resources holding no rows.
WITH latest AS (
  SELECT resource_id, max(extract_date) AS d FROM permit_extract GROUP BY resource_id
), counted AS (
  SELECT e.resource_id, count(*) AS n FROM permit_extract e JOIN latest l
    ON e.resource_id = l.resource_id AND e.extract_date = l.d GROUP BY e.resource_id
)
SELECT r.package_name, r.resource_id, r.name AS resource,
       (c.n IS NOT NULL OR r.datastore_rows IS NOT NULL) AS readable
FROM resources r LEFT JOIN counted c ON c.resource_id = r.resource_id
WHERE r.state = 'active' AND coalesce(r.datastore_active, false)
  AND coalesce(c.n, r.datastore_rows, 0) = 0
