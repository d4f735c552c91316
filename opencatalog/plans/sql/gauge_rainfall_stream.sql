-- One row per rainfall reading key with the value received last.
WITH s AS (
  SELECT site_id, list_filter(channels, lambda c: lower(c.name) = 'rainfall') AS rain FROM gauge_sites
), ch AS (SELECT site_id, rain[1].channel_id AS channel_id FROM s WHERE len(rain) = 1),
k AS (
  SELECT r.site_id, r.channel_id, r.reading_ts, max(r.received_at) AS last_at
  FROM gauge_readings r JOIN ch ON r.site_id = ch.site_id AND r.channel_id = ch.channel_id
  GROUP BY ALL
)
SELECT k.site_id, k.channel_id, k.reading_ts, min(r.value) AS rainfall, CAST(year(k.reading_ts) AS INTEGER) AS year
FROM k JOIN gauge_readings r ON r.site_id = k.site_id AND r.channel_id = k.channel_id
  AND r.reading_ts = k.reading_ts AND r.received_at = k.last_at
GROUP BY ALL
