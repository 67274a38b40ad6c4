-- Summary of every 300 s window sliding by 30 s, as a batch query.
WITH rows AS (
    SELECT DISTINCT ON (host, ts, pid) host, ts, pid, name, user_name,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss
    FROM proc_metrics
),
win AS (
    SELECT r.*, floor(r.ts / 30) * 30 - g.i * 30 AS s
    FROM rows r CROSS JOIN generate_series(0, 9) AS g(i)
    WHERE floor(r.ts / 30) * 30 - g.i * 30 > r.ts - 300
),
per_proc AS (
    SELECT s, host, pid, avg(cpu_percent) AS avg_cpu, max(mem_rss) AS peak_rss
    FROM win GROUP BY s, host, pid
)
SELECT make_timestamp(CAST(s AS BIGINT) * 1000000) AS window_start, make_timestamp(CAST(s + 300 AS BIGINT) * 1000000) AS window_end, count(*) AS active_procs, coalesce(sum(avg_cpu), 0.0) AS total_cpu,
       CAST(coalesce(sum(peak_rss), 0) AS BIGINT) AS total_rss
FROM per_proc GROUP BY s
