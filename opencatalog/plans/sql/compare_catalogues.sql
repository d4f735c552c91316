-- Differences between the contributor and delivery copies of each package.
WITH n AS (
  SELECT name, count(*) FILTER (WHERE site = 'contrib') AS nc, count(*) FILTER (WHERE site = 'delivery') AS nd
  FROM packages GROUP BY name
), c AS (SELECT * FROM packages WHERE site = 'contrib'), d AS (SELECT * FROM packages WHERE site = 'delivery'),
pairs AS (
  SELECT n.name, c.title AS c_title, d.title AS d_title, c.dataset_category AS c_cat, d.dataset_category AS d_cat,
         c.refresh_rate AS c_rr, d.refresh_rate AS d_rr, c.owner_division AS c_od, d.owner_division AS d_od,
         c.owner_email AS c_oe, d.owner_email AS d_oe, c.notes AS c_notes, d.notes AS d_notes,
         c.information_url AS c_iu, d.information_url AS d_iu, c.state AS c_state, d.state AS d_state,
         c.topics AS c_topics, d.topics AS d_topics, c.civic_issues AS c_ci, d.civic_issues AS d_ci,
         c.tags AS c_tags, d.tags AS d_tags, c.formats AS c_formats, d.formats AS d_formats
  FROM n JOIN c ON c.name = n.name JOIN d ON d.name = n.name WHERE n.nc = 1 AND n.nd = 1
)
SELECT name, CAST(NULL AS VARCHAR) AS field, 'missing_in_delivery' AS issue FROM n WHERE nd = 0
UNION ALL SELECT name, NULL, 'missing_in_contrib' FROM n WHERE nc = 0
UNION ALL SELECT name, NULL, 'duplicate_in_contrib' FROM n WHERE nc > 1
UNION ALL SELECT name, NULL, 'duplicate_in_delivery' FROM n WHERE nd > 1
UNION ALL SELECT name, 'title', 'differs' FROM pairs WHERE c_title IS DISTINCT FROM d_title
UNION ALL SELECT name, 'dataset_category', 'differs' FROM pairs WHERE c_cat IS DISTINCT FROM d_cat
UNION ALL SELECT name, 'refresh_rate', 'differs' FROM pairs WHERE c_rr IS DISTINCT FROM d_rr
UNION ALL SELECT name, 'owner_division', 'differs' FROM pairs WHERE c_od IS DISTINCT FROM d_od
UNION ALL SELECT name, 'owner_email', 'differs' FROM pairs WHERE c_oe IS DISTINCT FROM d_oe
UNION ALL SELECT name, 'notes', 'differs' FROM pairs WHERE c_notes IS DISTINCT FROM d_notes
UNION ALL SELECT name, 'information_url', 'differs' FROM pairs WHERE c_iu IS DISTINCT FROM d_iu
UNION ALL SELECT name, 'state', 'differs' FROM pairs WHERE c_state IS DISTINCT FROM d_state
UNION ALL SELECT name, 'topics', 'differs' FROM pairs WHERE c_topics IS DISTINCT FROM d_topics
UNION ALL SELECT name, 'civic_issues', 'differs' FROM pairs WHERE c_ci IS DISTINCT FROM d_ci
UNION ALL SELECT name, 'tags', 'differs' FROM pairs WHERE c_tags IS DISTINCT FROM d_tags
UNION ALL SELECT name, 'formats', 'differs' FROM pairs WHERE c_formats IS DISTINCT FROM d_formats
