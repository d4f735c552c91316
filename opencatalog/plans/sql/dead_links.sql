-- Dataset pages and files asked for in 2024 though they are gone.
WITH h AS (
  SELECT DISTINCT hit_id, visitor_id, ts, hit_type, referrer, link_url,
         CASE WHEN split_part(page_url, '?', 1) LIKE '%/' THEN split_part(page_url, '?', 1)
              ELSE split_part(page_url, '?', 1) || '/' END AS page
  FROM web_hits WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'
), asked AS (
  SELECT 'page' AS kind, split_part(page, '/', 5) AS target, * FROM h
  WHERE hit_type = 'view' AND starts_with(page, 'https://portal.example.org/dataset/')
  UNION ALL
  SELECT 'file', split_part(link_url, '/', 5), * FROM h
  WHERE hit_type = 'download' AND starts_with(link_url, 'files.portal.example.org/')
)
SELECT kind, target, count(*) AS hits, count(DISTINCT visitor_id) AS visitors, max(ts) AS last_hit,
       coalesce(list_sort(list(DISTINCT referrer) FILTER (referrer IS NOT NULL)), []) AS referrers
FROM asked
WHERE target <> ''
  AND NOT (kind = 'page' AND target IN (SELECT name FROM packages WHERE site = 'delivery' AND state = 'active'))
  AND NOT (kind = 'file' AND target IN (SELECT resource_id FROM resources WHERE state = 'active'))
GROUP BY kind, target
