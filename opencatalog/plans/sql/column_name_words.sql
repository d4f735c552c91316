-- Declared column names split into lower-case words.
WITH a AS (
  SELECT resource_id, unnest(generate_series(1, len(attributes))) AS position,
         unnest(attributes) AS attr
  FROM resources
)
SELECT resource_id, CAST(position AS INTEGER) AS position, attr.id AS column_name,
       list_filter(string_split_regex(lower(
           regexp_replace(regexp_replace(attr.id, '(.)([A-Z][a-z]+)', '\1_\2', 'g'),
                          '([a-z0-9])([A-Z])', '\1_\2', 'g')), '[-_\s]'), lambda w: w <> '') AS words
FROM a
