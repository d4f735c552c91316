-- Column dictionary rows derived from declared attributes.
WITH a AS (
  SELECT package_name, resource_id, name AS resource,
         unnest(generate_series(1, len(attributes))) AS position, unnest(attributes) AS attr
  FROM resources
)
SELECT package_name AS package, resource_id, resource, CAST(position AS INTEGER) AS position,
       coalesce(attr.target_name, attr.id) AS name, coalesce(attr.source_name, attr.id) AS source,
       attr.type AS type, attr.format AS format,
       CASE WHEN trim(attr.notes) <> '' THEN attr.notes END AS notes,
       (trim(attr.notes) <> '') IS TRUE AS documented
FROM a
