-- Monthly file downloads per catalogue package.
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM web_hits),
c AS (
  SELECT strftime(ts, '%Y%m') AS month, link_url AS url, count(*) AS clicks
  FROM h WHERE hit_type = 'download' AND link_url IS NOT NULL GROUP BY ALL
), e AS (
  SELECT *, string_split(url, '/') AS parts FROM c WHERE starts_with(url, 'files.portal.example.org/')
), n AS (
  SELECT e.month, p.name AS package_name, e.clicks, e.parts[len(e.parts)] AS file_name
  FROM e JOIN packages p ON p.package_id = e.parts[3]
)
SELECT month, package_name, sum(clicks) AS downloads, count(DISTINCT file_name) AS files
FROM n GROUP BY month, package_name
