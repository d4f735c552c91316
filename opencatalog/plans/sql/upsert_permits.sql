-- Cleared permits: the latest line of the latest extract per key, typed by the dictionary.
WITH e AS (
  SELECT * FROM permit_extract
  WHERE resource_id = (SELECT resource_id FROM resources WHERE name = 'building-permits-cleared-2024')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PERMIT_NUM, REVISION_NUM ORDER BY extract_date DESC, line_no DESC) AS rn
  FROM e WHERE PERMIT_NUM IS NOT NULL AND REVISION_NUM IS NOT NULL
), kept AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
  UNION ALL SELECT * FROM e WHERE PERMIT_NUM IS NULL OR REVISION_NUM IS NULL
)
SELECT replace(PERMIT_NUM, chr(0), ' ') AS PERMIT_NUM, replace(REVISION_NUM, chr(0), ' ') AS REVISION_NUM,
       replace(PERMIT_TYPE, chr(0), ' ') AS PERMIT_TYPE, replace(STRUCTURE_TYPE, chr(0), ' ') AS STRUCTURE_TYPE,
       replace(WORK, chr(0), ' ') AS WORK, replace(STREET_NUM, chr(0), ' ') AS STREET_NUM,
       replace(STREET_NAME, chr(0), ' ') AS STREET_NAME, replace(STREET_TYPE, chr(0), ' ') AS STREET_TYPE,
       replace(POSTAL, chr(0), ' ') AS POSTAL, replace(WARD_GRID, chr(0), ' ') AS WARD_GRID,
       replace(APPLICATION_DATE, chr(0), ' ') AS APPLICATION_DATE, replace(ISSUED_DATE, chr(0), ' ') AS ISSUED_DATE,
       replace(COMPLETED_DATE, chr(0), ' ') AS COMPLETED_DATE, replace(EST_CONST_COST, chr(0), ' ') AS EST_CONST_COST,
       replace(DESCRIPTION, chr(0), ' ') AS DESCRIPTION, replace(CURRENT_USE, chr(0), ' ') AS CURRENT_USE,
       replace(PROPOSED_USE, chr(0), ' ') AS PROPOSED_USE,
       replace(DWELLING_UNITS_CREATED, chr(0), ' ') AS DWELLING_UNITS_CREATED,
       CASE WHEN regexp_full_match(trim(LATITUDE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(LATITUDE) AS DOUBLE) END AS LATITUDE,
       CASE WHEN regexp_full_match(trim(LONGITUDE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(LONGITUDE) AS DOUBLE) END AS LONGITUDE,
       CASE WHEN regexp_full_match(trim(GEO_ID), '[+-]?[0-9]+') THEN try_cast(trim(GEO_ID) AS BIGINT) END AS GEO_ID,
       CASE WHEN regexp_full_match(trim(LATITUDE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND regexp_full_match(trim(LONGITUDE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN json_object('type', 'Point', 'coordinates',
                             json_array(CAST(trim(LONGITUDE) AS DOUBLE), CAST(trim(LATITUDE) AS DOUBLE)))::VARCHAR
       END AS geometry,
       extract_date
FROM kept
