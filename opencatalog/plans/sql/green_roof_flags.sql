-- Green-roof permit rows flagged when they start some active permit number.
WITH ids AS (SELECT name, resource_id FROM resources),
prefixes AS (
  SELECT DISTINCT substr(PERMIT_NUM, 1, 9) AS p FROM permit_extract
  WHERE resource_id = (SELECT resource_id FROM ids WHERE name = 'building-permits-active')
    AND PERMIT_NUM IS NOT NULL
)
SELECT e.extract_date, e.source_file, e.line_no, e.PERMIT_NUM,
       coalesce(e.PERMIT_NUM IN (SELECT p FROM prefixes), false) AS eco_roof
FROM permit_extract e
WHERE e.resource_id = (SELECT resource_id FROM ids WHERE name = 'building-permits-green-roofs')
