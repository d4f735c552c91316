-- Permits added, removed or changed between the two latest active extracts.
WITH e AS (
  SELECT * FROM permit_extract
  WHERE resource_id = (SELECT resource_id FROM resources WHERE name = 'building-permits-active')
    AND PERMIT_NUM IS NOT NULL AND REVISION_NUM IS NOT NULL
), dates AS (
  SELECT extract_date, row_number() OVER (ORDER BY extract_date DESC) AS k
  FROM (SELECT DISTINCT extract_date FROM permit_extract
        WHERE resource_id = (SELECT resource_id FROM resources WHERE name = 'building-permits-active'))
), last_line AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, d.k, row_number() OVER (PARTITION BY d.k, PERMIT_NUM, REVISION_NUM ORDER BY line_no DESC) AS rn
    FROM e JOIN dates d USING (extract_date) WHERE d.k <= 2) WHERE rn = 1
), a AS (SELECT * FROM last_line WHERE k = 2), b AS (SELECT * FROM last_line WHERE k = 1)
SELECT coalesce(a.PERMIT_NUM, b.PERMIT_NUM) AS PERMIT_NUM, coalesce(a.REVISION_NUM, b.REVISION_NUM) AS REVISION_NUM,
       CASE WHEN a.PERMIT_NUM IS NULL THEN 'added' WHEN b.PERMIT_NUM IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.PERMIT_NUM = b.PERMIT_NUM AND a.REVISION_NUM = b.REVISION_NUM
WHERE a.PERMIT_NUM IS NULL OR b.PERMIT_NUM IS NULL
   OR a.PERMIT_TYPE IS DISTINCT FROM b.PERMIT_TYPE OR a.STRUCTURE_TYPE IS DISTINCT FROM b.STRUCTURE_TYPE
   OR a.WORK IS DISTINCT FROM b.WORK OR a.STREET_NUM IS DISTINCT FROM b.STREET_NUM
   OR a.STREET_NAME IS DISTINCT FROM b.STREET_NAME OR a.STREET_TYPE IS DISTINCT FROM b.STREET_TYPE
   OR a.POSTAL IS DISTINCT FROM b.POSTAL OR a.WARD_GRID IS DISTINCT FROM b.WARD_GRID
   OR a.APPLICATION_DATE IS DISTINCT FROM b.APPLICATION_DATE OR a.ISSUED_DATE IS DISTINCT FROM b.ISSUED_DATE
   OR a.COMPLETED_DATE IS DISTINCT FROM b.COMPLETED_DATE OR a.EST_CONST_COST IS DISTINCT FROM b.EST_CONST_COST
   OR a.DESCRIPTION IS DISTINCT FROM b.DESCRIPTION OR a.CURRENT_USE IS DISTINCT FROM b.CURRENT_USE
   OR a.PROPOSED_USE IS DISTINCT FROM b.PROPOSED_USE
   OR a.DWELLING_UNITS_CREATED IS DISTINCT FROM b.DWELLING_UNITS_CREATED
   OR a.LATITUDE IS DISTINCT FROM b.LATITUDE OR a.LONGITUDE IS DISTINCT FROM b.LONGITUDE
   OR a.GEO_ID IS DISTINCT FROM b.GEO_ID
