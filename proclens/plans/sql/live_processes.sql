-- Processes of every 300 s window sliding by 30 s, with last-seen time.
WITH rows AS (
    SELECT DISTINCT ON (host, ts, pid) host, ts, pid, name, user_name,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss
    FROM proc_metrics
),
win AS (
    SELECT r.*, floor(r.ts / 30) * 30 - g.i * 30 AS s
    FROM rows r CROSS JOIN generate_series(0, 9) AS g(i)
    WHERE floor(r.ts / 30) * 30 - g.i * 30 > r.ts - 300
)
SELECT make_timestamp(CAST(s AS BIGINT) * 1000000) AS window_start, make_timestamp(CAST(s + 300 AS BIGINT) * 1000000) AS window_end, host, pid, name, user_name, max(ts) AS last_seen
FROM win GROUP BY s, host, pid, name, user_name
