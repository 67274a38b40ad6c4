-- Distance of each host's mean CPU and memory from the program's median host.
WITH s AS (
  SELECT DISTINCT host, ts, pid, ppid, name, create_time, CAST(cpu_percent AS DOUBLE) AS cpu, mem_rss
  FROM (SELECT host, ts, pid, ppid, name, create_time, cpu_percent, mem_rss FROM proc_metrics
        UNION ALL SELECT host, ts, pid, ppid, name, create_time, cpu_percent, mem_rss FROM legacy_metrics)),
x AS (SELECT name, host, avg(cpu) AS cpu, avg(mem_rss) AS rss, round(avg(cpu), 9) AS c, round(avg(mem_rss), 3) AS r
      FROM s GROUP BY ALL),
m AS (SELECT name, count(*) AS hosts, quantile_disc(c, 0.5) AS c, quantile_disc(r, 0.5) AS r FROM x GROUP BY name),
d AS (SELECT x.name, quantile_disc(abs(x.c - m.c), 0.5) AS c, quantile_disc(abs(x.r - m.r), 0.5) AS r
      FROM x JOIN m ON m.name IS NOT DISTINCT FROM x.name GROUP BY x.name)
SELECT x.name, x.host, m.hosts, x.cpu AS avg_cpu, (x.c - m.c) / nullif(d.c, 0) AS cpu_score,
       x.rss AS avg_rss, (x.r - m.r) / nullif(d.r, 0) AS rss_score
FROM x JOIN m ON m.name IS NOT DISTINCT FROM x.name JOIN d ON d.name IS NOT DISTINCT FROM x.name
