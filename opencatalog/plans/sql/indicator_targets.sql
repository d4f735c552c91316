-- Each measure's targets, one row per measure, year and period.
WITH t AS (SELECT measure_id, unnest(targets) AS t FROM indicators)
SELECT measure_id, t.y AS year, t.p AS period_number_in_year,
       CASE WHEN regexp_full_match(trim(t.v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(t.v) AS DOUBLE) END AS target
FROM t
