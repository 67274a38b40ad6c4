-- CPU seconds per chain of names, from the topmost process present at the tick downwards.
WITH RECURSIVE r AS (SELECT DISTINCT host, ts, tick_no, pid, ppid, name, start_time, cpu_percent FROM raw_samples),
tick AS (SELECT host, ts, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS t
         FROM (SELECT DISTINCT host, ts FROM raw_samples)),
n AS (SELECT DISTINCT host, ts, tick_no FROM raw_samples),
spent AS (
  SELECT r.*, CASE WHEN n.ts IS NULL THEN 0 ELSE CAST(r.cpu_percent AS DOUBLE) / 100 * (r.ts - tick.t) END AS seconds
  FROM r JOIN tick ON tick.host = r.host AND tick.ts = r.ts
  LEFT JOIN n ON n.host = r.host AND n.ts = tick.t AND n.tick_no = r.tick_no - 1),
edge AS (SELECT c.host, c.ts, c.pid, c.ppid FROM r c JOIN r p ON p.host = c.host AND p.ts = c.ts AND p.pid = c.ppid),
climb AS (
  SELECT host, ts, pid, ppid AS above FROM edge
  UNION
  SELECT c.host, c.ts, c.pid, e.ppid FROM climb c JOIN edge e ON e.host = c.host AND e.ts = c.ts AND e.pid = c.above),
cut AS (SELECT host, ts, pid FROM climb GROUP BY ALL HAVING bool_or(above = pid) AND min(above) = pid),
link AS (SELECT * FROM edge ANTI JOIN cut USING (host, ts, pid)),
down AS (
  SELECT host, ts, pid, [name] AS path FROM r ANTI JOIN link USING (host, ts, pid)
  UNION ALL
  SELECT d.host, d.ts, l.pid, list_append(d.path, c.name)
  FROM down d JOIN link l ON l.host = d.host AND l.ts = d.ts AND l.ppid = d.pid
  JOIN r c ON c.host = l.host AND c.ts = l.ts AND c.pid = l.pid),
own AS (
  SELECT path, sum(seconds) AS seconds, count(DISTINCT (s.host, s.pid, s.start_time)) AS procs
  FROM down d JOIN spent s ON s.host = d.host AND s.ts = d.ts AND s.pid = d.pid GROUP BY path),
total AS (
  SELECT path[1:k] AS path, sum(seconds) AS seconds
  FROM (SELECT path, seconds, unnest(range(1, len(path) + 1)) AS k FROM own) GROUP BY ALL)
SELECT o.path, o.seconds AS self_seconds, t.seconds AS total_seconds, o.procs FROM own o JOIN total t ON t.path = o.path
