-- Monthly mean rainfall of each gauge beside that of its five nearest neighbours.
WITH latest AS (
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
), m AS (
  SELECT l.site_id, strftime(l.reading_ts, '%Y%m') AS month, count(*) AS readings, avg(l.rainfall) AS mean_mm,
         any_value(g.latitude) AS lat, any_value(g.longitude) AS lon
  FROM latest l JOIN gauge_sites g ON l.site_id = g.site_id
  WHERE l.rainfall >= 0 AND NOT isnan(l.rainfall) AND NOT isnan(g.latitude) AND NOT isnan(g.longitude)
  GROUP BY 1, 2
), near AS (
  SELECT a.site_id, a.month, b.mean_mm, row_number() OVER (PARTITION BY a.site_id, a.month ORDER BY
    asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))), b.site_id) AS place
  FROM m a JOIN m b ON a.month = b.month AND a.site_id <> b.site_id
), n AS (SELECT site_id, month, count(*) AS neighbours, median(mean_mm) AS mm FROM near WHERE place <= 5 GROUP BY 1, 2)
SELECT m.site_id, m.month, m.readings, m.mean_mm, CAST(coalesce(n.neighbours, 0) AS INTEGER) AS neighbours,
       n.mm AS neighbour_mm, m.mean_mm / nullif(n.mm, 0) AS ratio
FROM m LEFT JOIN n ON m.site_id = n.site_id AND m.month = n.month
