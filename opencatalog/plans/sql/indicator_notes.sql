-- Narratives split into notes tagged with year and period number.
WITH pieces AS (
  SELECT measure_id, unnest(string_split(notes, '<br /><br />')) AS raw FROM indicators WHERE length(notes) > 10
), c AS (
  SELECT measure_id, replace(trim(replace(raw, '<br />', ''), e' \t\n\r\x0b\x0c'), '&amp;', '&') AS piece FROM pieces
), t AS (
  SELECT measure_id, piece,
    CASE WHEN regexp_matches(piece, '(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$') THEN 'q'
         WHEN regexp_matches(piece, '(?s)^\[Annual ([0-9]{4})\](.*)$') THEN 'a'
         WHEN regexp_matches(piece, '(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$') THEN 'w' END AS kind
  FROM c
), v AS (
  SELECT measure_id,
    CASE kind WHEN 'q' THEN regexp_extract(piece, '(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$', 2)
              WHEN 'a' THEN regexp_extract(piece, '(?s)^\[Annual ([0-9]{4})\](.*)$', 1)
              WHEN 'w' THEN regexp_extract(piece, '(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$', 2) END AS y,
    CASE kind WHEN 'q' THEN CAST(regexp_extract(piece, '(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$', 1) AS INTEGER)
              WHEN 'a' THEN CAST(regexp_extract(piece, '(?s)^\[Annual ([0-9]{4})\](.*)$', 1) AS INTEGER)
              WHEN 'w' THEN CASE regexp_extract(piece, '(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$', 1)
                 WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4
                 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8
                 WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12
                 WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 WHEN 'Fall' THEN 4 END END AS period,
    CASE kind WHEN 'q' THEN regexp_extract(piece, '(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$', 3)
              WHEN 'a' THEN regexp_extract(piece, '(?s)^\[Annual ([0-9]{4})\](.*)$', 2)
              WHEN 'w' THEN regexp_extract(piece, '(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$', 3) END AS note
  FROM t WHERE kind IS NOT NULL
)
SELECT measure_id, CAST(y AS INTEGER) AS year, period AS period_number_in_year, note
FROM v WHERE period IS NOT NULL AND note <> ''
