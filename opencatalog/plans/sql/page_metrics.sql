-- Monthly per-page usage from sessions folded in SQL.
WITH RECURSIVE h AS (
  SELECT hit_id, visitor_id, ts, hit_type, page_url,
         row_number() OVER (PARTITION BY visitor_id ORDER BY ts, hit_id) AS rn
  FROM (SELECT DISTINCT hit_id, visitor_id, ts, hit_type, page_url FROM web_hits)
), s AS (
  SELECT visitor_id, rn, ts, ts AS start_ts, 1 AS n, 1 AS session_no FROM h WHERE rn = 1
  UNION ALL
  SELECT h.visitor_id, h.rn, h.ts,
         CASE WHEN h.ts - s.ts > INTERVAL 30 MINUTE OR h.ts - s.start_ts >= INTERVAL 2 HOUR OR s.n >= 5000
              THEN h.ts ELSE s.start_ts END,
         CASE WHEN h.ts - s.ts > INTERVAL 30 MINUTE OR h.ts - s.start_ts >= INTERVAL 2 HOUR OR s.n >= 5000
              THEN 1 ELSE s.n + 1 END,
         CASE WHEN h.ts - s.ts > INTERVAL 30 MINUTE OR h.ts - s.start_ts >= INTERVAL 2 HOUR OR s.n >= 5000
              THEN s.session_no + 1 ELSE s.session_no END
  FROM s JOIN h ON h.visitor_id = s.visitor_id AND h.rn = s.rn + 1
), lab AS (
  SELECT h.*, s.session_no,
         CASE WHEN ends_with(split_part(h.page_url, '?', 1), '/') THEN split_part(h.page_url, '?', 1)
              ELSE split_part(h.page_url, '?', 1) || '/' END AS page
  FROM h JOIN s USING (visitor_id, rn)
), sess AS (
  SELECT visitor_id, session_no, min(ts) AS st, max(ts) AS en,
         count(*) FILTER (WHERE hit_type = 'view') AS sv
  FROM lab GROUP BY visitor_id, session_no
), g AS (
  SELECT strftime(ts, '%Y%m') AS month, page, visitor_id, session_no, count(*) AS nv
  FROM lab WHERE hit_type = 'view' GROUP BY ALL
), m AS (
  SELECT month, page, count(*) AS sessions, count(DISTINCT visitor_id) AS users, sum(nv) AS views,
         count(*) FILTER (WHERE sess.sv = 1) AS bounced,
         avg((epoch_us(en) - epoch_us(st)) / 1e6) FILTER (WHERE sess.sv <> 1) AS avg_session_duration_sec
  FROM g JOIN sess USING (visitor_id, session_no) GROUP BY month, page
)
SELECT month, page, sessions, users, CAST(views AS BIGINT) AS views, views / sessions AS views_per_session,
       100.0 * bounced / sessions AS bounce_rate, avg_session_duration_sec
FROM m
