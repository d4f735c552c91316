-- Stale packages ranked by views of their page in the 90 days before 2025-01-01.
WITH c AS (
  SELECT name, refresh_rate,
         CASE lower(refresh_rate) WHEN 'daily' THEN 1 WHEN 'weekly' THEN 7 WHEN 'bi-weekly' THEN 14
              WHEN 'monthly' THEN 30 WHEN 'quarterly' THEN 91 WHEN 'semi-annually' THEN 182
              WHEN 'annually' THEN 365 END AS t,
         CASE WHEN regexp_full_match(last_refreshed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?)?')
              THEN try_cast(replace(last_refreshed, 'T', ' ') AS TIMESTAMP) END AS last_ts
  FROM packages WHERE site = 'delivery' AND state = 'active' AND NOT coalesce(is_retired, false)
), s AS (
  SELECT name, refresh_rate AS rate,
         CAST(floor(date_diff('microsecond', last_ts, TIMESTAMP '2025-01-01 00:00:00') / 86400000000.0) AS BIGINT) AS days, t
  FROM c WHERE t IS NOT NULL AND last_ts IS NOT NULL
), v AS (
  SELECT CASE WHEN ends_with(split_part(page_url, '?', 1), '/') THEN split_part(page_url, '?', 1)
              ELSE split_part(page_url, '?', 1) || '/' END AS page, count(DISTINCT hit_id) AS recent_views
  FROM web_hits
  WHERE hit_type = 'view' AND ts >= TIMESTAMP '2024-10-03 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY 1
)
SELECT s.name, s.rate, s.days, CAST(coalesce(v.recent_views, 0) AS BIGINT) AS recent_views
FROM s LEFT JOIN v ON v.page = 'https://portal.example.org/dataset/' || s.name || '/'
WHERE s.days > s.t
ORDER BY recent_views DESC, days DESC, name ASC
LIMIT 10
