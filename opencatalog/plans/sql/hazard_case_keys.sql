-- Every inspection finding keyed by case, date and hazard; repeats kept.
WITH u AS (SELECT est_id, program, unnest(units) AS u FROM inspections),
i AS (SELECT est_id, program, unnest(u.inspections) AS i FROM u),
f AS (SELECT est_id, program, i.insp_date AS insp_date, unnest(i.infractions) AS f FROM i)
SELECT md5(concat_ws('_', CAST(est_id AS VARCHAR), insp_date, f.type_desc)) AS row_key, est_id, program,
       insp_date, f.type_desc AS type_desc, f.severity AS severity
FROM f
