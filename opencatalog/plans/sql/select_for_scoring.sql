-- Resources scored on a forced run, as table or file.
SELECT p.name AS package, r.resource_id, r.name AS resource,
       CASE WHEN p.dataset_category IN ('Document', 'Website') THEN 'filestore' ELSE 'datastore' END AS store_type,
       p.owner_division AS division
FROM packages p
JOIN resources r ON r.package_id = p.package_id AND r.state = 'active'
WHERE p.site = 'delivery' AND p.state = 'active' AND lower(p.name) <> 'metadata-catalog'
  AND NOT coalesce(p.is_retired, false)
  AND (p.dataset_category IN ('Document', 'Website') OR coalesce(r.datastore_active, false))
