-- Entry and exit pages of sessions per month of the session start.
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
), per AS (
  SELECT visitor_id, session_no, min(ts) AS st,
         arg_min(page, (ts, hit_id)) FILTER (WHERE hit_type = 'view') AS entry_page,
         arg_max(page, (ts, hit_id)) FILTER (WHERE hit_type = 'view') AS exit_page
  FROM lab GROUP BY visitor_id, session_no
), e AS (
  SELECT strftime(st, '%Y%m') AS month, entry_page AS page, 1 AS en, 0 AS ex FROM per WHERE entry_page IS NOT NULL
  UNION ALL
  SELECT strftime(st, '%Y%m'), exit_page, 0, 1 FROM per WHERE exit_page IS NOT NULL
)
SELECT month, page, CAST(sum(en) AS BIGINT) AS entries, CAST(sum(ex) AS BIGINT) AS exits FROM e GROUP BY month, page
