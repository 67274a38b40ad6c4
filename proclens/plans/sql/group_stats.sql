-- Per name and owner: mean CPU (2 decimals), peak memory, instances.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
scoped AS (SELECT * FROM store WHERE ts > 1773100800 - 300),
groups AS (
    SELECT name, user_name, round(avg(cpu_percent) * 100) / 100 AS avg_cpu,
           max(mem_rss) AS peak_rss, count(DISTINCT (host, pid)) AS instances
    FROM scoped GROUP BY name, user_name
)
SELECT * FROM groups
