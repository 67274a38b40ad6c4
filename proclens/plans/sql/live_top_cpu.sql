-- Per 300 s window sliding by 30 s, the first 10 names and owners by avg_cpu.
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
groups AS (
    SELECT s, name, user_name, round(avg(cpu_percent) * 100) / 100 AS avg_cpu,
           max(mem_rss) AS peak_rss, count(DISTINCT (host, pid)) AS instances
    FROM win GROUP BY s, name, user_name
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY s ORDER BY avg_cpu DESC NULLS LAST,
                   name ASC NULLS LAST, user_name ASC NULLS LAST) AS INTEGER) AS rank
    FROM groups
)
SELECT make_timestamp(CAST(s AS BIGINT) * 1000000) AS window_start, make_timestamp(CAST(s + 300 AS BIGINT) * 1000000) AS window_end, rank, name, user_name, avg_cpu, peak_rss, instances
FROM ranked WHERE rank <= 10
