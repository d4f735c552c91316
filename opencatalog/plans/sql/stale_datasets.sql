-- The five scheduled packages furthest past their cadence on 2025-01-01.
WITH c AS (
  SELECT name, owner_email, owner_division, refresh_rate,
         CASE lower(refresh_rate) WHEN 'daily' THEN 1 WHEN 'weekly' THEN 7 WHEN 'bi-weekly' THEN 14
              WHEN 'monthly' THEN 30 WHEN 'quarterly' THEN 91 WHEN 'semi-annually' THEN 182
              WHEN 'annually' THEN 365 END AS t,
         CASE WHEN regexp_full_match(last_refreshed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?)?')
              THEN try_cast(replace(last_refreshed, 'T', ' ') AS TIMESTAMP) END AS last_ts
  FROM packages
  WHERE site = 'delivery' AND state = 'active' AND NOT coalesce(is_retired, false)
), d AS (
  SELECT *, CAST(floor(date_diff('microsecond', last_ts, TIMESTAMP '2025-01-01 00:00:00') / 86400000000.0) AS BIGINT) AS days
  FROM c WHERE t IS NOT NULL AND last_ts IS NOT NULL
)
SELECT name, owner_email AS email, owner_division AS publisher, refresh_rate AS rate,
       CAST(last_ts AS DATE) AS last, CAST(CAST(last_ts AS DATE) + t AS DATE) AS next_due, days
FROM d WHERE days > t
ORDER BY days DESC, name ASC
LIMIT 5
