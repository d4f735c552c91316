-- Measure points aligned with targets, target-only periods added, notes attached.
WITH ok AS (SELECT count(*) FILTER (WHERE coalesce(len(c), 0) <> 1) = 0 AS valid FROM indicators),
attrs AS (
  SELECT measure_id, replace(replace(m, chr(10), ' '), '&amp;', '&') AS measure_name, it AS interval_type,
         vt AS value_type, da AS decimal_accuracy, dd AS desired_direction,
         replace(c[1], '&amp;', '&') AS category, replace(ds, '&amp;', '&') AS data_source_notes,
         cp AS city_perspective_note
  FROM indicators
), pts AS (
  SELECT a.*, pt.y AS year, pt.p AS period_number_in_year,
         CASE WHEN regexp_full_match(trim(pt.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pt.v) AS DOUBLE) END AS measure_value
  FROM (SELECT measure_id, unnest(vs) AS pt FROM indicators) p JOIN attrs a USING (measure_id)
), tgt AS (
  SELECT measure_id, t.y AS year, t.p AS period_number_in_year,
         CASE WHEN regexp_full_match(trim(t.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t.v) AS DOUBLE) END AS target
  FROM (SELECT measure_id, unnest(targets) AS t FROM indicators)
), pieces AS (
  SELECT measure_id, replace(trim(replace(raw, '<br />', '')), '&amp;', '&') AS piece
  FROM (SELECT measure_id, unnest(string_split(notes, '<br /><br />')) AS raw FROM indicators WHERE length(notes) > 10)
), tagged AS (
  SELECT measure_id,
    CASE WHEN regexp_matches(piece, '(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$') THEN regexp_extract(piece, '(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$', 2)
         WHEN regexp_matches(piece, '(?s)^\[Annual ([0-9]{4})\](.*)$') THEN regexp_extract(piece, '(?s)^\[Annual ([0-9]{4})\](.*)$', 1)
         WHEN regexp_matches(piece, '(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$') THEN regexp_extract(piece, '(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$', 2) END AS y,
    CASE WHEN regexp_matches(piece, '(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$') THEN CAST(regexp_extract(piece, '(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$', 1) AS INTEGER)
         WHEN regexp_matches(piece, '(?s)^\[Annual ([0-9]{4})\](.*)$') THEN CAST(regexp_extract(piece, '(?s)^\[Annual ([0-9]{4})\](.*)$', 1) AS INTEGER)
         WHEN regexp_matches(piece, '(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$') THEN
           CASE regexp_extract(piece, '(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$', 1)
             WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4 WHEN 'May' THEN 5
             WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10
             WHEN 'November' THEN 11 WHEN 'December' THEN 12 WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2
             WHEN 'Summer' THEN 3 WHEN 'Fall' THEN 4 END END AS period,
    CASE WHEN regexp_matches(piece, '(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$') THEN regexp_extract(piece, '(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$', 3)
         WHEN regexp_matches(piece, '(?s)^\[Annual ([0-9]{4})\](.*)$') THEN regexp_extract(piece, '(?s)^\[Annual ([0-9]{4})\](.*)$', 2)
         WHEN regexp_matches(piece, '(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$') THEN regexp_extract(piece, '(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$', 3) END AS note
  FROM pieces
), nts AS (
  SELECT measure_id, CAST(y AS BIGINT) AS year, CAST(period AS BIGINT) AS period_number_in_year, note
  FROM tagged WHERE period IS NOT NULL AND note <> ''
), aligned AS (
  SELECT p.*, t.target FROM pts p LEFT JOIN tgt t USING (measure_id, year, period_number_in_year)
  UNION ALL
  SELECT a.*, t.year, t.period_number_in_year, NULL::DOUBLE AS measure_value, t.target
  FROM tgt t JOIN attrs a USING (measure_id)
  WHERE NOT EXISTS (SELECT 1 FROM pts p WHERE p.measure_id = t.measure_id AND p.year = t.year
                    AND p.period_number_in_year = t.period_number_in_year)
)
SELECT a.measure_id, measure_name, interval_type, value_type, decimal_accuracy, desired_direction, category,
       data_source_notes, city_perspective_note, a.year, a.period_number_in_year, measure_value, target, n.note
FROM aligned a LEFT JOIN nts n USING (measure_id, year, period_number_in_year)
WHERE (SELECT valid FROM ok)
