-- Last hour of the process with the most samples in that hour.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
scoped AS (SELECT * FROM store WHERE ts > 1773100800 - 3600),
target AS (
    SELECT host, pid FROM scoped GROUP BY host, pid
    ORDER BY count(DISTINCT ts) DESC, host, pid LIMIT 1
)
SELECT ts, round(cpu_percent * 100) / 100 AS cpu_percent, mem_rss
FROM scoped JOIN target USING (host, pid) ORDER BY ts
