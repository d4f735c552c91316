-- Hits and distinct visitors by weekday (1 = Monday), hour and hit type.
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM web_hits)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, hit_type,
       count(*) AS hits, count(DISTINCT visitor_id) AS visitors
FROM h GROUP BY ALL
