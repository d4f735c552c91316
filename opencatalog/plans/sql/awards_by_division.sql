-- Awarded contract value per client division and year.
WITH a AS (
  SELECT client_division, coalesce(sup.award_date, replace(award_date, chr(10), ' ')) AS award_date,
         sup.award_amount AS award_amount
  FROM (SELECT *, unnest(awarded_suppliers) AS sup FROM bids)
), d AS (
  SELECT unnest(CASE WHEN len(client_division) = 0 THEN [NULL::VARCHAR]
                     ELSE list_transform(client_division, lambda x: trim(x)) END) AS division,
         CASE WHEN regexp_full_match(award_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(year(try_strptime(award_date, '%Y-%m-%d')) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(award_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(award_amount) AS DOUBLE) END AS amount
  FROM a
)
SELECT division, year, count(*) AS awards, sum(amount) AS total_amount FROM d GROUP BY division, year
