-- Browsers ranked per month by views, capped at 250, with the month's total.
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM web_hits),
c AS (SELECT strftime(ts, '%Y%m') AS month, browser AS value, count(*) AS views
      FROM h WHERE hit_type = 'view' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY views DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
             sum(views) OVER (PARTITION BY month) AS month_total FROM c)
SELECT month, value, views, rank, CAST(month_total AS BIGINT) AS month_total FROM r WHERE rank <= 250
