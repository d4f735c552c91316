-- Rainfall per gauge site and day from the latest value received per reading.
WITH s AS (
  SELECT site_id, list_filter(channels, lambda c: lower(c.name) = 'rainfall') AS rain FROM gauge_sites
), ch AS (SELECT site_id, rain[1].channel_id AS channel_id FROM s WHERE len(rain) = 1),
k AS (
  SELECT r.site_id, r.channel_id, r.reading_ts, arg_max(r.value, r.received_at) AS rainfall
  FROM gauge_readings r JOIN ch ON r.site_id = ch.site_id AND r.channel_id = ch.channel_id
  GROUP BY r.site_id, r.channel_id, r.reading_ts
)
SELECT site_id, CAST(reading_ts AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE rainfall >= 0) AS valid,
       coalesce(sum(rainfall) FILTER (WHERE rainfall >= 0), 0.0) AS total_mm,
       max(rainfall) FILTER (WHERE rainfall >= 0) AS max_mm
FROM k GROUP BY site_id, CAST(reading_ts AS DATE)
