-- One row per awarded supplier; supplier fields override the call's.
WITH x AS (SELECT *, unnest(awarded_suppliers) AS sup FROM bids)
SELECT replace(call_number, chr(10), ' ') AS call_number, replace(notice_type, chr(10), ' ') AS notice_type,
       replace(status, chr(10), ' ') AS status, replace(title, chr(10), ' ') AS title,
       replace(description, chr(10), ' ') AS description, replace(commodity, chr(10), ' ') AS commodity,
       array_to_string(client_division, ',') AS client_division,
       replace(buyer_name, chr(10), ' ') AS buyer_name, replace(buyer_email, chr(10), ' ') AS buyer_email,
       replace(issue_date, chr(10), ' ') AS issue_date, replace(closing_date, chr(10), ' ') AS closing_date,
       coalesce(sup.award_date, replace(award_date, chr(10), ' ')) AS award_date,
       sup.successful_bidder AS successful_bidder, sup.award_amount AS award_amount,
       coalesce(sup.supplier_address, replace(supplier_address, chr(10), ' ')) AS supplier_address,
       coalesce(sup.supplier_city, replace(supplier_city, chr(10), ' ')) AS supplier_city
FROM x
