-- Rainfall readings after the high-water mark up to 2025-01-01, with site attributes.
WITH s AS (
  SELECT site_id, name, latitude, longitude, list_filter(channels, lambda c: lower(c.name) = 'rainfall') AS rain
  FROM gauge_sites
), ch AS (SELECT site_id, name, latitude, longitude, rain[1].channel_id AS channel_id FROM s WHERE len(rain) = 1),
r AS (SELECT g.*, ch.name, ch.latitude, ch.longitude FROM gauge_readings g JOIN ch USING (site_id, channel_id)),
m AS (SELECT coalesce(max(reading_ts), TIMESTAMP '2000-01-01') AS latest FROM r
      WHERE received_at <= TIMESTAMP '2024-07-01 00:00:00')
SELECT DISTINCT site_id, name, latitude, longitude, channel_id, reading_ts, value AS rainfall,
       CAST(year(reading_ts) AS INTEGER) AS year
FROM r WHERE reading_ts >= (SELECT latest FROM m) + INTERVAL 1 SECOND
         AND reading_ts <= TIMESTAMP '2025-01-01 00:00:00'
