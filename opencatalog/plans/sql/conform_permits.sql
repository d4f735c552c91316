-- The latest active permit extract typed by its dictionary; bad values NULL.
WITH e AS (
  SELECT * FROM permit_extract
  WHERE resource_id = (SELECT resource_id FROM resources WHERE name = 'building-permits-active')
    AND extract_date = (SELECT max(extract_date) FROM permit_extract
                        WHERE resource_id = (SELECT resource_id FROM resources WHERE name = 'building-permits-active'))
)
SELECT replace(PERMIT_NUM, chr(0), ' ') AS PERMIT_NUM, replace(REVISION_NUM, chr(0), ' ') AS REVISION_NUM,
       replace(PERMIT_TYPE, chr(0), ' ') AS PERMIT_TYPE, replace(STRUCTURE_TYPE, chr(0), ' ') AS STRUCTURE_TYPE,
       replace(WORK, chr(0), ' ') AS WORK, replace(STREET_NUM, chr(0), ' ') AS STREET_NUM,
       replace(STREET_NAME, chr(0), ' ') AS STREET_NAME, replace(STREET_TYPE, chr(0), ' ') AS STREET_TYPE,
       replace(POSTAL, chr(0), ' ') AS POSTAL, replace(WARD_GRID, chr(0), ' ') AS WARD_GRID,
       CASE WHEN regexp_full_match(replace(APPLICATION_DATE, '/', '-'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN CAST(try_strptime(replace(APPLICATION_DATE, '/', '-'), '%m-%d-%Y') AS DATE) END AS APPLICATION_DATE,
       CASE WHEN regexp_full_match(replace(ISSUED_DATE, '/', '-'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN CAST(try_strptime(replace(ISSUED_DATE, '/', '-'), '%m-%d-%Y') AS DATE) END AS ISSUED_DATE,
       CASE WHEN regexp_full_match(replace(COMPLETED_DATE, '/', '-'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN CAST(try_strptime(replace(COMPLETED_DATE, '/', '-'), '%m-%d-%Y') AS DATE) END AS COMPLETED_DATE,
       CASE WHEN regexp_full_match(trim(EST_CONST_COST), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(EST_CONST_COST) AS DOUBLE) END AS EST_CONST_COST,
       replace(DESCRIPTION, chr(0), ' ') AS DESCRIPTION, replace(CURRENT_USE, chr(0), ' ') AS CURRENT_USE,
       replace(PROPOSED_USE, chr(0), ' ') AS PROPOSED_USE,
       CASE WHEN regexp_full_match(trim(DWELLING_UNITS_CREATED), '[+-]?[0-9]+')
            THEN try_cast(trim(DWELLING_UNITS_CREATED) AS BIGINT) END AS DWELLING_UNITS_CREATED,
       CASE WHEN regexp_full_match(trim(LATITUDE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(LATITUDE) AS DOUBLE) END AS LATITUDE,
       CASE WHEN regexp_full_match(trim(LONGITUDE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(LONGITUDE) AS DOUBLE) END AS LONGITUDE,
       CASE WHEN regexp_full_match(trim(GEO_ID), '[+-]?[0-9]+') THEN try_cast(trim(GEO_ID) AS BIGINT) END AS GEO_ID,
       CASE WHEN regexp_full_match(trim(LATITUDE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND regexp_full_match(trim(LONGITUDE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN json_object('type', 'Point', 'coordinates',
                             json_array(CAST(trim(LONGITUDE) AS DOUBLE), CAST(trim(LATITUDE) AS DOUBLE)))::VARCHAR
       END AS geometry
FROM e
