-- A catalogue entry for every dataset request in progress, and whether its name is taken.
WITH asked AS (
  SELECT ticket_key, replace(replace(lower(summary), '/', '-'), ' ', '-') AS name, summary AS title,
         trim(divisions[1], e' \t\n\r\x0b\x0c') AS owner_division, description AS notes
  FROM tickets WHERE request_type = 'New dataset' AND current_status = 'In Progress'
)
SELECT ticket_key, name, title, owner_division, notes,
       coalesce(count(*) OVER (PARTITION BY name) > 1 OR name IN (SELECT p.name FROM packages p), false) AS name_taken
FROM asked
