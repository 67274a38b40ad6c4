-- Whole history of the process id with the most samples.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
target AS (
    SELECT host, pid FROM store GROUP BY host, pid
    ORDER BY count(DISTINCT ts) DESC, host, pid LIMIT 1
)
SELECT ts, name, create_time, cpu_percent, mem_rss
FROM store JOIN target USING (host, pid)
