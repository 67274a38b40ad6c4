-- Top 10 (host, name, pid) by unrounded mean CPU in the last 300 s.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
scoped AS (SELECT * FROM store WHERE ts > 1773100800 - 300),
hogs AS (
    SELECT host, name, pid, avg(cpu_percent) AS avg_cpu, max(mem_rss) / 1e6 AS max_rss_mb
    FROM scoped GROUP BY host, name, pid
)
SELECT CAST(row_number() OVER (ORDER BY avg_cpu DESC NULLS LAST, host ASC NULLS LAST,
                               name ASC NULLS LAST, pid ASC NULLS LAST) AS INTEGER) AS rank,
       host, name, pid, avg_cpu, max_rss_mb
FROM hogs ORDER BY rank LIMIT 10
