-- Gauge sites with exactly one channel named rainfall.
WITH s AS (
  SELECT site_id, name, latitude, longitude,
         list_filter(channels, lambda c: lower(c.name) = 'rainfall') AS rain
  FROM gauge_sites
)
SELECT site_id, name, latitude, longitude, rain[1].channel_id AS channel_id FROM s WHERE len(rain) = 1
