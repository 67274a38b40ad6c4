WITH RECURSIVE s AS (
  SELECT DISTINCT host, ts, pid, ppid, name, create_time, CAST(cpu_percent AS DOUBLE) AS cpu, mem_rss
  FROM (SELECT host, ts, pid, ppid, name, create_time, cpu_percent, mem_rss FROM proc_metrics
        UNION ALL SELECT host, ts, pid, ppid, name, create_time, cpu_percent, mem_rss FROM legacy_metrics)),
edge AS (
  SELECT c.host, c.ts, c.pid, c.ppid
  FROM s c JOIN s p ON p.host = c.host AND p.ts = c.ts AND p.pid = c.ppid
  WHERE c.ppid NOT IN (0, 1)),
climb AS (
  SELECT host, ts, pid, pid AS at FROM s
  UNION
  SELECT c.host, c.ts, c.pid, e.ppid
  FROM climb c JOIN edge e ON e.host = c.host AND e.ts = c.ts AND e.pid = c.at),
ends AS (
  SELECT c.host, c.ts, c.pid, c.at
  FROM climb c LEFT JOIN edge e ON e.host = c.host AND e.ts = c.ts AND e.pid = c.at
  WHERE e.pid IS NULL),
member AS (
  SELECT s.host, CAST(to_timestamp(floor(s.ts)) AT TIME ZONE 'UTC' AS DATE) AS day, r.name AS app,
         s.ts, s.pid, s.create_time, s.cpu, s.mem_rss
  FROM s JOIN ends e ON e.host = s.host AND e.ts = s.ts AND e.pid = s.pid
  JOIN s r ON r.host = e.host AND r.ts = e.ts AND r.pid = e.at),
tick AS (
  SELECT host, day, app, ts, coalesce(sum(cpu), 0) AS cpu, sum(mem_rss) AS rss FROM member GROUP BY ALL),
load AS (SELECT host, day, app, avg(cpu) AS avg_cpu, max(rss) AS peak_rss FROM tick GROUP BY ALL),
procs AS (SELECT host, day, app, count(DISTINCT (pid, create_time)) AS procs FROM member GROUP BY ALL)
SELECT p.host, p.day, p.app, p.procs, l.avg_cpu, CAST(l.peak_rss AS BIGINT) AS peak_rss
FROM procs p JOIN load l ON l.host = p.host AND l.day = p.day AND l.app IS NOT DISTINCT FROM p.app
