-- Food inspections flattened to inspection, infraction and prosecution, first key kept.
WITH u AS (SELECT *, generate_subscripts(units, 1) AS upos, unnest(units) AS u FROM inspections WHERE program = 'food'),
i AS (SELECT *, generate_subscripts(u.inspections, 1) AS ipos, unnest(u.inspections) AS i FROM u),
f AS (
  SELECT i.*, CASE WHEN len(i.i.infractions) > 0 THEN f.fpos ELSE -1 END AS fpos,
         CASE WHEN len(i.i.infractions) > 0 THEN f.f END AS f
  FROM i LEFT JOIN LATERAL (SELECT generate_subscripts(i.i.infractions, 1) AS fpos, unnest(i.i.infractions) AS f) f ON true
), k AS (
  SELECT md5(concat_ws('_', CAST(est_id AS VARCHAR), i.insp_date, CASE WHEN f IS NOT NULL THEN f.type_desc END)) AS row_key,
         est_id, est_name, est_type, address, unit, postal, latitude, longitude, i, f, upos, ipos, fpos FROM f
), firsts AS (
  SELECT row_key, arg_min({'est_id': est_id, 'est_name': est_name, 'est_type': est_type, 'address': address,
                           'unit': unit, 'postal': postal, 'latitude': latitude, 'longitude': longitude,
                           'i': i, 'f': f}, (upos, ipos, fpos)) AS r
  FROM k GROUP BY row_key
), d AS (
  SELECT row_key, r, x.d FROM firsts LEFT JOIN LATERAL (SELECT unnest(r.f.details) AS d) x ON true
)
SELECT row_key, r.est_id AS est_id, r.est_name AS est_name, r.est_type AS est_type, r.address AS address,
       r.unit AS unit, r.postal AS postal, r.latitude AS latitude, r.longitude AS longitude,
       r.i.status AS inspection_status,
       CASE WHEN regexp_full_match(r.i.insp_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(r.i.insp_date AS DATE) END AS inspection_date,
       r.f.type_desc AS infraction_type, r.f.severity AS severity, d.action AS action,
       CASE WHEN regexp_full_match(d.outcome_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d.outcome_date AS DATE) END AS outcome_date,
       d.outcome_desc AS outcome_desc, d.amount_fined AS amount_fined
FROM d
