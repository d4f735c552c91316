-- Open procurement calls as flat rows.
SELECT replace(call_number, chr(10), ' ') AS call_number, replace(notice_type, chr(10), ' ') AS notice_type,
       replace(title, chr(10), ' ') AS title, replace(description, chr(10), ' ') AS description,
       replace(commodity, chr(10), ' ') AS commodity, array_to_string(client_division, ',') AS client_division,
       replace(buyer_name, chr(10), ' ') AS buyer_name, replace(buyer_email, chr(10), ' ') AS buyer_email,
       replace(issue_date, chr(10), ' ') AS issue_date, replace(closing_date, chr(10), ' ') AS closing_date
FROM bids WHERE status = 'Open'
