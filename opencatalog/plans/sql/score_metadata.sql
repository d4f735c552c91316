-- Metadata score and code of each selected resource.
WITH sel AS (
  SELECT r.resource_id, p.notes, p.topics, p.owner_email, p.information_url, r.attributes,
         CASE WHEN p.dataset_category IN ('Document', 'Website') THEN 'filestore' ELSE 'datastore' END AS store_type
  FROM packages p JOIN resources r ON r.package_id = p.package_id AND r.state = 'active'
  WHERE p.site = 'delivery' AND p.state = 'active' AND lower(p.name) <> 'metadata-catalog'
    AND NOT coalesce(p.is_retired, false)
    AND (p.dataset_category IN ('Document', 'Website') OR coalesce(r.datastore_active, false))
), f AS (
  SELECT *,
    ((notes IS NOT NULL AND notes <> '')::INT + (topics IS NOT NULL AND len(topics) > 0)::INT
      + (owner_email IS NOT NULL AND owner_email <> '' AND NOT contains(owner_email, 'opendata@example.org'))::INT
      + (information_url IS NOT NULL AND information_url <> '')::INT) / 4.0 AS d,
    store_type = 'datastore' AND coalesce(len(attributes), 0) > 0 AS has_attrs,
    list_filter(coalesce(attributes, []), lambda a: coalesce(a.id <> 'geometry', true) AND NOT (a.notes IS NOT NULL AND a.notes <> '')) AS undoc,
    list_bool_or(list_transform(coalesce(attributes, []), lambda a: a.notes IS NOT NULL AND a.notes <> '')) AS any_doc
  FROM sel
), m AS (
  SELECT *, array_to_string(list_filter([CASE WHEN notes IS NULL THEN 'notes' END, CASE WHEN topics IS NULL THEN 'topics' END,
                                         CASE WHEN owner_email IS NULL THEN 'owner_email' END,
                                         CASE WHEN information_url IS NULL THEN 'information_url' END], lambda x: x IS NOT NULL), ',') AS missing
  FROM f
)
SELECT resource_id,
       CASE WHEN has_attrs THEN (d + (1 - len(undoc) / len(attributes))) / 2 ELSE d END AS metadata,
       (CASE WHEN missing <> '' THEN '~metadata_missing:' || missing ELSE '' END)
       || (CASE WHEN coalesce(contains(owner_email, 'opendata@example.org'), false) THEN '~owner_is_opendata' ELSE '' END)
       || (CASE WHEN has_attrs AND NOT coalesce(any_doc, false) THEN '~all_data_def_missing'
                WHEN has_attrs AND len(undoc) > 0 THEN '~missing_def_cols:' || array_to_string(list_transform(undoc, lambda a: a.id), ',')
                ELSE '' END) AS metadata_code
FROM m
