WITH r AS (SELECT DISTINCT * FROM raw_samples),
tick AS (SELECT host, ts, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS t
         FROM (SELECT DISTINCT host, ts FROM raw_samples)),
n AS (SELECT DISTINCT host, ts, tick_no FROM raw_samples),
spent AS (
  SELECT r.host, r.ts, r.pid, r.start_time, r.uid,
         CASE WHEN n.ts IS NULL THEN 0 ELSE CAST(r.cpu_percent AS DOUBLE) / 100 * (r.ts - tick.t) END AS seconds
  FROM r JOIN tick ON tick.host = r.host AND tick.ts = r.ts
  LEFT JOIN n ON n.host = r.host AND n.ts = tick.t AND n.tick_no = r.tick_no - 1)
SELECT CAST(to_timestamp(floor(s.ts)) AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(u.user_name, '') AS user_name,
       sum(s.seconds) AS cpu_seconds, count(DISTINCT (s.host, s.pid, s.start_time)) AS procs
FROM spent s LEFT JOIN users u ON u.uid = s.uid GROUP BY ALL
