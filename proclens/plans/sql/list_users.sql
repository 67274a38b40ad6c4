-- Owners of the window, null as '', in code point order.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
scoped AS (SELECT * FROM store WHERE ts > 1773100800 - 300)
SELECT DISTINCT coalesce(user_name, '') AS user_name FROM scoped ORDER BY user_name
