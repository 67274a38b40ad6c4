-- The summary per owner, null owner as ''.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
scoped AS (SELECT * FROM store WHERE ts > 1773100800 - 300),
per_proc AS (
    SELECT coalesce(user_name, '') AS user_name, host, pid,
           avg(cpu_percent) AS avg_cpu, max(mem_rss) AS peak_rss
    FROM scoped GROUP BY 1, 2, 3
)
SELECT user_name, count(*) AS active_procs, coalesce(sum(avg_cpu), 0.0) AS total_cpu,
       CAST(coalesce(sum(peak_rss), 0) AS BIGINT) AS total_rss
FROM per_proc GROUP BY user_name
