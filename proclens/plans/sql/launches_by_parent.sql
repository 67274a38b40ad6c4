-- First sample of every process, with the name of its parent at that tick.
WITH s AS (
  SELECT DISTINCT host, ts, pid, ppid, name, create_time, CAST(cpu_percent AS DOUBLE) AS cpu, mem_rss
  FROM (SELECT host, ts, pid, ppid, name, create_time, cpu_percent, mem_rss FROM proc_metrics
        UNION ALL SELECT host, ts, pid, ppid, name, create_time, cpu_percent, mem_rss FROM legacy_metrics)),
launch AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY host, pid, create_time ORDER BY ts) = 1),
named AS (SELECT p.name AS parent_name, l.name, l.host, l.ts
          FROM launch l LEFT JOIN s p ON p.host = l.host AND p.ts = l.ts AND p.pid = l.ppid),
total AS (SELECT name, count(*) AS n FROM named GROUP BY name),
firsts AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY parent_name, name ORDER BY ts, host) = 1)
SELECT g.parent_name, g.name, g.launches, g.hosts, g.launches / total.n AS share, f.ts AS first_ts, f.host AS first_host
FROM (SELECT parent_name, name, count(*) AS launches, count(DISTINCT host) AS hosts FROM named GROUP BY ALL) g
JOIN total ON total.name IS NOT DISTINCT FROM g.name
JOIN firsts f ON f.name IS NOT DISTINCT FROM g.name AND f.parent_name IS NOT DISTINCT FROM g.parent_name
