-- Visitors per month seen for the first time and returning from an earlier month.
WITH m AS (SELECT DISTINCT visitor_id, strftime(ts, '%Y%m') AS month FROM web_hits),
f AS (SELECT visitor_id, min(month) AS first FROM m GROUP BY visitor_id)
SELECT m.month, count(*) FILTER (WHERE m.month = f.first) AS new_visitors,
       count(*) FILTER (WHERE m.month > f.first) AS returning_visitors
FROM m JOIN f USING (visitor_id) GROUP BY m.month
