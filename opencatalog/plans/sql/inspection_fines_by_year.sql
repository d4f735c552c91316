-- Prosecutions and fines per year and severity from the flat food table.
WITH u AS (SELECT *, generate_subscripts(units, 1) AS upos, unnest(units) AS u FROM inspections WHERE program = 'food'),
i AS (SELECT *, generate_subscripts(u.inspections, 1) AS ipos, unnest(u.inspections) AS i FROM u),
f AS (
  SELECT i.*, CASE WHEN len(i.i.infractions) > 0 THEN f.fpos ELSE -1 END AS fpos,
         CASE WHEN len(i.i.infractions) > 0 THEN f.f END AS f
  FROM i LEFT JOIN LATERAL (SELECT generate_subscripts(i.i.infractions, 1) AS fpos, unnest(i.i.infractions) AS f) f ON true
), k AS (
  SELECT md5(concat_ws('_', CAST(est_id AS VARCHAR), i.insp_date, CASE WHEN f IS NOT NULL THEN f.type_desc END)) AS row_key,
         f, upos, ipos, fpos FROM f
), firsts AS (
  SELECT row_key, arg_min(f, (upos, ipos, fpos)) AS f FROM k GROUP BY row_key
), d AS (
  SELECT f.severity AS severity, unnest(f.details) AS d FROM firsts WHERE f IS NOT NULL
)
SELECT CAST(year(CAST(d.outcome_date AS DATE)) AS INTEGER) AS year, severity, count(*) AS prosecutions,
       count(d.amount_fined) AS fined, coalesce(sum(d.amount_fined), 0.0) AS total_fined
FROM d WHERE regexp_full_match(d.outcome_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(d.outcome_date AS DATE) IS NOT NULL
GROUP BY ALL
