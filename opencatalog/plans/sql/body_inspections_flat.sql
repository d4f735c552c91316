-- Personal-service inspections flattened, empty deeper levels padded with NULLs.
WITH u AS (SELECT *, unnest(units) AS u FROM inspections WHERE program = 'body'),
i AS (SELECT u.*, x.i FROM u LEFT JOIN LATERAL (SELECT unnest(u.u.inspections) AS i) x ON true),
f AS (SELECT i.*, x.f FROM i LEFT JOIN LATERAL (SELECT unnest(i.i.infractions) AS f) x ON true),
d AS (SELECT f.*, x.d FROM f LEFT JOIN LATERAL (SELECT unnest(f.f.details) AS d) x ON true)
SELECT est_id, est_name, address, u.unit_name AS service, i.status AS inspection_status,
       CASE WHEN regexp_full_match(i.insp_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(i.insp_date AS DATE) END AS inspection_date,
       i.observation AS observation, f.category AS infraction_category, f.type_desc AS infraction_type,
       d.action AS action,
       CASE WHEN regexp_full_match(d.outcome_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d.outcome_date AS DATE) END AS outcome_date,
       d.outcome_desc AS outcome_desc, d.amount_fined AS amount_fined,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
            THEN json_object('type', 'Point', 'coordinates', json_array(longitude, latitude))::VARCHAR END AS geometry
FROM d
