-- Status transitions per ticket, with a created row and a reconciling final row.
WITH t AS (
  SELECT ticket_key, created, current_status, status_changed,
         list_reverse(list_filter(changelog, lambda e: e.items[1].field = 'status')) AS st
  FROM tickets
), steps AS (
  SELECT ticket_key, created, NULL::VARCHAR AS from_status, 'Created' AS to_status, created AS step_at FROM t
  UNION ALL
  SELECT ticket_key, created, s.items[1].from_string, s.items[1].to_string, s.created
  FROM (SELECT ticket_key, created, unnest(st) AS s FROM t)
  UNION ALL
  SELECT ticket_key, created, st[len(st)].items[1].to_string, current_status, status_changed FROM t
  WHERE len(st) > 0 AND st[len(st)].items[1].to_string IS DISTINCT FROM current_status
)
SELECT ticket_key AS ticket_id,
       CASE WHEN length(created) > 9 THEN try_cast(substr(created, 1, length(created) - 9) AS TIMESTAMP) END AS created,
       from_status, to_status,
       CASE WHEN length(step_at) > 9 THEN try_cast(substr(step_at, 1, length(step_at) - 9) AS TIMESTAMP) END AS status_ts
FROM steps
