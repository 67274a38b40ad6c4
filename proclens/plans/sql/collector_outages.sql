-- Successive ticks whose numbers do not follow each other.
WITH tick AS (
  SELECT host, ts, list(DISTINCT tick_no) AS n FROM raw_samples GROUP BY ALL),
pair AS (
  SELECT host, ts, n, lag(ts) OVER w AS t, lag(n) OVER w AS m FROM tick WINDOW w AS (PARTITION BY host ORDER BY ts)),
gap AS (
  SELECT host, t AS from_ts, ts AS to_ts, list_min(n) - list_max(m) - 1 AS missed
  FROM pair WHERE t IS NOT NULL AND NOT list_has_any(n, list_transform(m, lambda x: x + 1))),
alive AS (
  SELECT g.host, g.from_ts, count(DISTINCT (a.pid, a.start_time)) AS survivors
  FROM gap g JOIN raw_samples a ON a.host = g.host AND a.ts = g.from_ts
  JOIN raw_samples b ON b.host = g.host AND b.ts = g.to_ts AND b.pid = a.pid AND b.start_time = a.start_time
  GROUP BY ALL)
SELECT g.host, g.from_ts, g.to_ts, g.to_ts - g.from_ts AS seconds, CASE WHEN missed >= 0 THEN missed END AS missed_ticks,
       coalesce(survivors, 0) AS survivors, coalesce(survivors, 0) = 0 AS restarted
FROM gap g LEFT JOIN alive a ON a.host = g.host AND a.from_ts = g.from_ts
