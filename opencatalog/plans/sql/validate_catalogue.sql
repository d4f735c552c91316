-- One row per violation of the allowed topics, civic issues and table formats.
WITH topics AS (SELECT unnest(['City government', 'Locations and mapping', 'Community services', 'Transportation',
    'Public safety', 'Health', 'Finance', 'Culture and tourism', 'Environment', 'Business',
    'Parks and recreation', 'Permits and licenses', 'Water', 'Garbage and recycling',
    'Development and infrastructure']) AS v),
issues AS (SELECT unnest(['Climate change', 'Fiscal responsibility', 'Mobility', 'Affordable housing',
    'Poverty reduction']) AS v),
pt AS (SELECT package_id, unnest(topics) AS v FROM packages),
pc AS (SELECT package_id, unnest(civic_issues) AS v FROM packages)
SELECT package_id, CAST(NULL AS VARCHAR) AS resource_id, 'topics_missing' AS rule, CAST(NULL AS VARCHAR) AS value
FROM packages WHERE topics IS NULL
UNION ALL
SELECT package_id, NULL, 'topic_not_allowed', v FROM pt WHERE v IS NULL OR v NOT IN (SELECT v FROM topics)
UNION ALL
SELECT package_id, NULL, 'civic_issue_not_allowed', v FROM pc WHERE v IS NULL OR v NOT IN (SELECT v FROM issues)
UNION ALL
SELECT package_id, resource_id, 'format_not_allowed', format FROM resources
WHERE url_type = 'datastore' AND (format IS NULL OR lower(format) NOT IN ('csv', 'xlsx', 'json', 'geojson'))
UNION ALL
SELECT package_id, resource_id, 'columns_missing', NULL FROM resources
WHERE url_type = 'datastore' AND coalesce(len(attributes), 0) = 0
