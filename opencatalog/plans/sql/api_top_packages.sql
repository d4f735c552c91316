-- The ten most requested packages per month by API calls that name them.
WITH p AS (SELECT CAST(log_date AS DATE) AS log_date, unnest(pids) AS x FROM api_usage),
n AS (
  SELECT strftime(p.log_date, '%Y%m') AS month, coalesce(k.name, p.x.pid) AS package_name, p.x.cnt AS cnt
  FROM p LEFT JOIN packages k ON k.package_id = p.x.pid
), m AS (SELECT month, package_name, sum(cnt) AS calls FROM n GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY calls DESC, package_name ASC) AS INTEGER) AS rank FROM m)
SELECT month, package_name, CAST(calls AS BIGINT) AS calls, rank FROM r WHERE rank <= 10
