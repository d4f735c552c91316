-- Delivery catalogue plus one row per contributor name it lacks (smallest package_id).
SELECT name, package_id, title, refresh_rate, false AS is_new FROM packages WHERE site = 'delivery'
UNION ALL
SELECT name, arg_min(package_id, package_id), arg_min(title, package_id), arg_min(refresh_rate, package_id), true
FROM packages
WHERE site = 'contrib' AND name NOT IN (SELECT name FROM packages WHERE site = 'delivery' AND name IS NOT NULL)
GROUP BY name
