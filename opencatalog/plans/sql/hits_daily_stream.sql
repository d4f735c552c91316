-- Daily hits per hit type, each hit_id counted once.
SELECT CAST(ts AS DATE) AS day, hit_type, count(DISTINCT hit_id) AS hits FROM web_hits GROUP BY ALL
