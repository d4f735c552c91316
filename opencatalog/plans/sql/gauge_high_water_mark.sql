-- Latest rainfall reading loaded by 2024-07-01 and the start of the next load.
WITH s AS (
  SELECT site_id, list_filter(channels, lambda c: lower(c.name) = 'rainfall') AS rain FROM gauge_sites
), ch AS (SELECT site_id, rain[1].channel_id AS channel_id FROM s WHERE len(rain) = 1),
m AS (
  SELECT coalesce(max(r.reading_ts), TIMESTAMP '2000-01-01 00:00:00') AS latest
  FROM gauge_readings r JOIN ch ON r.site_id = ch.site_id AND r.channel_id = ch.channel_id
  WHERE r.received_at <= TIMESTAMP '2024-07-01 00:00:00'
)
SELECT latest, latest + INTERVAL 1 SECOND AS next_from FROM m
