-- Cells of the latest active extract that fail their declared type.
WITH e AS (
  SELECT * FROM permit_extract
  WHERE resource_id = (SELECT resource_id FROM resources WHERE name = 'building-permits-active')
    AND extract_date = (SELECT max(extract_date) FROM permit_extract
                        WHERE resource_id = (SELECT resource_id FROM resources WHERE name = 'building-permits-active'))
), cells AS (
  SELECT source_file, line_no, 'APPLICATION_DATE' AS column_name, APPLICATION_DATE AS raw_value, 'date' AS kind FROM e
  UNION ALL SELECT source_file, line_no, 'ISSUED_DATE', ISSUED_DATE, 'date' FROM e
  UNION ALL SELECT source_file, line_no, 'COMPLETED_DATE', COMPLETED_DATE, 'date' FROM e
  UNION ALL SELECT source_file, line_no, 'EST_CONST_COST', EST_CONST_COST, 'float' FROM e
  UNION ALL SELECT source_file, line_no, 'DWELLING_UNITS_CREATED', DWELLING_UNITS_CREATED, 'int' FROM e
  UNION ALL SELECT source_file, line_no, 'LATITUDE', LATITUDE, 'float' FROM e
  UNION ALL SELECT source_file, line_no, 'LONGITUDE', LONGITUDE, 'float' FROM e
  UNION ALL SELECT source_file, line_no, 'GEO_ID', GEO_ID, 'int' FROM e
)
SELECT source_file, line_no, column_name, raw_value FROM cells
WHERE raw_value IS NOT NULL AND trim(raw_value) <> ''
  AND CASE kind
        WHEN 'int' THEN NOT (regexp_full_match(trim(raw_value), '[+-]?[0-9]+') AND try_cast(trim(raw_value) AS BIGINT) IS NOT NULL)
        WHEN 'float' THEN NOT regexp_full_match(trim(raw_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        ELSE NOT (regexp_full_match(replace(raw_value, '/', '-'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  AND try_strptime(replace(raw_value, '/', '-'), '%m-%d-%Y') IS NOT NULL)
      END
