-- Days from creation to first publication per data request.
WITH t AS (
  SELECT ticket_key, created, list_reverse(list_filter(changelog, lambda e: e.items[1].field = 'status')) AS st,
         current_status, status_changed
  FROM tickets
), steps AS (
  SELECT ticket_key, created, s.items[1].to_string AS to_status, s.created AS step_at
  FROM (SELECT ticket_key, created, unnest(st) AS s FROM t)
  UNION ALL
  SELECT ticket_key, created, current_status, status_changed FROM t
  WHERE len(st) > 0 AND st[len(st)].items[1].to_string IS DISTINCT FROM current_status
), ts AS (
  SELECT ticket_key, try_cast(substr(created, 1, length(created) - 9) AS TIMESTAMP) AS created,
         try_cast(substr(step_at, 1, length(step_at) - 9) AS TIMESTAMP) AS step_at, to_status FROM steps
)
SELECT ticket_key AS ticket_id, min(created) AS created, min(step_at) AS published_at,
       CAST(floor(date_diff('microsecond', min(created), min(step_at)) / 86400000000.0) AS BIGINT) AS days
FROM ts WHERE to_status = 'Published' GROUP BY ticket_key
