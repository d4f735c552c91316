-- The daily API log unpivoted to one count per day, endpoint and id.
WITH p AS (SELECT log_date, uri, unnest(pids) AS x FROM api_usage),
r AS (SELECT log_date, uri, unnest(rids) AS x FROM api_usage),
i AS (SELECT log_date, uri, unnest(ids) AS x FROM api_usage)
SELECT CAST(log_date AS DATE) AS log_date, uri, x.pid AS id, x.cnt AS count FROM p
UNION ALL SELECT CAST(log_date AS DATE), uri, x.rid, x.cnt FROM r
UNION ALL SELECT CAST(log_date AS DATE), uri, x.id, x.cnt FROM i
UNION ALL SELECT CAST(log_date AS DATE), uri, NULL, cnt FROM api_usage
  WHERE pids IS NULL AND rids IS NULL AND ids IS NULL
