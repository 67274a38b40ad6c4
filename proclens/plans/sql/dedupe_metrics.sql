-- One row per (host, ts, pid), without src_file.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
)
SELECT * FROM store
