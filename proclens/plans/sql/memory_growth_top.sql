-- Top 10 processes (host, pid, create_time) by memory growth over 86400 s.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
scoped AS (SELECT * FROM store WHERE ts > 1773100800 - 86400),
per_proc AS (
    SELECT host, pid, create_time, min(ts) AS first_ts, max(ts) AS last_ts,
           arg_min_null(mem_rss, ts) AS first_rss, arg_max_null(mem_rss, ts) AS last_rss,
           arg_max_null(name, ts) AS name
    FROM scoped GROUP BY host, pid, create_time
)
SELECT CAST(row_number() OVER (ORDER BY (last_rss - first_rss) DESC, host, pid, create_time)
            AS INTEGER) AS rank,
       host, pid, create_time, name, first_ts, last_ts, (last_rss - first_rss) / 1e6 AS growth_mb
FROM per_proc ORDER BY rank LIMIT 10
