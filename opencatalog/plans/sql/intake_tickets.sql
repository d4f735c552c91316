-- One public row per data-request ticket.
SELECT ticket_key AS ticket_id, trim(summary) AS ticket_name,
       CASE WHEN len(divisions) > 0 THEN array_to_string(list_transform(divisions, lambda x: trim(x)), ', ') END AS division,
       list_filter(changelog, lambda e: e.items[1].field = 'Public Description')[1].items[1].to_string AS public_description,
       coalesce(request_type, 'Unknown') AS request_type,
       CASE WHEN length(created) > 9 THEN try_cast(substr(created, 1, length(created) - 9) AS TIMESTAMP) END AS created,
       CASE WHEN length(first_response[1]) > 9 THEN try_cast(substr(first_response[1], 1, length(first_response[1]) - 9) AS TIMESTAMP) END AS first_response,
       (resolution IS NOT NULL AND resolution <> '') AS resolved,
       coalesce(array_to_string(list_filter(list_transform(issuelinks, lambda l: l.inward_key), lambda k: k IS NOT NULL), ','), '') AS linked_ticket_ids
FROM tickets
