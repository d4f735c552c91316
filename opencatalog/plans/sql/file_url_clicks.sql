-- Monthly download clicks per file link, naming package and file on the download host.
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM web_hits),
c AS (
  SELECT strftime(ts, '%Y%m') AS month, link_url AS url, count(*) AS clicks
  FROM h WHERE hit_type = 'download' AND link_url IS NOT NULL GROUP BY ALL
), e AS (
  SELECT *, starts_with(url, 'files.portal.example.org/') AS on_host, string_split(url, '/') AS parts FROM c
)
SELECT e.month, e.url, e.clicks, p.name AS package_name,
       CASE WHEN on_host THEN parts[len(parts)] END AS file_name
FROM e LEFT JOIN packages p ON on_host AND p.package_id = parts[3]
