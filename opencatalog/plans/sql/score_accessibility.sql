-- Accessibility score and code of each selected resource.
WITH sel AS (
  SELECT r.resource_id, r.name AS resource, p.tags, p.formats, p.refresh_rate,
         CASE WHEN p.dataset_category IN ('Document', 'Website') THEN 'filestore' ELSE 'datastore' END AS store_type
  FROM packages p JOIN resources r ON r.package_id = p.package_id AND r.state = 'active'
  WHERE p.site = 'delivery' AND p.state = 'active' AND lower(p.name) <> 'metadata-catalog'
    AND NOT coalesce(p.is_retired, false)
    AND (p.dataset_category IN ('Document', 'Website') OR coalesce(r.datastore_active, false))
), eng AS (
  SELECT resource_name, arg_min(engine, config_id) AS engine FROM etl_configs
  WHERE resource_name IS NOT NULL GROUP BY resource_name
), j AS (
  SELECT sel.*, coalesce(eng.engine <> '', false) AS found,
         CASE WHEN coalesce(len(tags), 0) > 0 THEN 1.0 ELSE 0.5 END AS tag_part,
         coalesce(list_bool_and(list_transform(coalesce(formats, []), lambda f: coalesce(f IN ('CSV', 'XLSX', 'XLS', 'ZIP'), false))), true) AS plain
  FROM sel LEFT JOIN eng ON eng.resource_name = sel.resource
)
SELECT resource_id,
       CASE WHEN store_type = 'filestore' AND plain THEN 0.0
            ELSE (tag_part + CASE WHEN store_type = 'filestore' THEN (CASE WHEN found THEN 0.8 ELSE 0.5 END)
                                  ELSE (CASE WHEN found THEN 1.0 ELSE 0.5 END) END) / 2 END AS accessibility,
       CASE WHEN lower(refresh_rate) = 'real-time' THEN ''
            ELSE (CASE WHEN NOT found THEN '~no_pipeline_found' ELSE '' END)
              || (CASE WHEN tag_part = 0.5 THEN '~no_tags' ELSE '' END)
              || (CASE WHEN store_type = 'filestore' THEN '~filestore_resource' ELSE '' END) END AS accessibility_code
FROM j
