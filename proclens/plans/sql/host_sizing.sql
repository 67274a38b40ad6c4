-- Per host, load and memory of whole ticks: median, 95th percentile and peak.
WITH s AS (
  SELECT DISTINCT host, ts, pid, ppid, name, create_time, CAST(cpu_percent AS DOUBLE) AS cpu, mem_rss
  FROM (SELECT host, ts, pid, ppid, name, create_time, cpu_percent, mem_rss FROM proc_metrics
        UNION ALL SELECT host, ts, pid, ppid, name, create_time, cpu_percent, mem_rss FROM legacy_metrics)),
prog AS (SELECT host, ts, name, sum(coalesce(CAST(cpu AS DECIMAL(38, 15)), 0)) AS cpu, sum(mem_rss) AS rss
         FROM s GROUP BY ALL),
tick AS (SELECT host, ts, sum(cpu) AS cpu, sum(rss) AS rss FROM prog GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY cpu) AS c,
                  row_number() OVER (PARTITION BY host ORDER BY rss) AS m,
                  count(*) OVER (PARTITION BY host) AS n FROM tick),
peak AS (SELECT t.host, t.ts, p.name
         FROM (SELECT host, ts FROM tick QUALIFY row_number() OVER (PARTITION BY host ORDER BY cpu DESC, ts) = 1) t
         JOIN prog p ON p.host = t.host AND p.ts = t.ts
         QUALIFY row_number() OVER (PARTITION BY t.host ORDER BY p.cpu DESC, p.name ASC NULLS LAST) = 1)
SELECT r.host, count(*) AS ticks,
       CAST(min(cpu) FILTER (100 * c >= 50 * n) AS DOUBLE) AS cpu_p50,
       CAST(min(cpu) FILTER (100 * c >= 95 * n) AS DOUBLE) AS cpu_p95, CAST(max(cpu) AS DOUBLE) AS cpu_peak,
       CAST(min(rss) FILTER (100 * m >= 95 * n) AS BIGINT) AS rss_p95, CAST(max(rss) AS BIGINT) AS rss_peak,
       any_value(peak.ts) AS peak_ts, any_value(peak.name) AS peak_name
FROM ranked r JOIN peak ON peak.host = r.host GROUP BY r.host
