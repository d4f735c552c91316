-- One row per measure and data point (no rows when a measure lacks a single category).
WITH ok AS (SELECT count(*) FILTER (WHERE coalesce(len(c), 0) <> 1) = 0 AS valid FROM indicators),
p AS (SELECT *, unnest(vs) AS pt FROM indicators)
SELECT measure_id, replace(replace(m, chr(10), ' '), '&amp;', '&') AS measure_name, it AS interval_type,
       vt AS value_type, da AS decimal_accuracy, dd AS desired_direction,
       replace(c[1], '&amp;', '&') AS category, replace(ds, '&amp;', '&') AS data_source_notes,
       cp AS city_perspective_note, pt.y AS year, pt.p AS period_number_in_year,
       CASE WHEN regexp_full_match(trim(pt.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pt.v) AS DOUBLE) END AS measure_value
FROM p WHERE (SELECT valid FROM ok)
