-- Per host, the first 10 names and owners by avg_cpu.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
scoped AS (SELECT * FROM store WHERE ts > 1773100800 - 300),
groups AS (
    SELECT host, name, user_name, round(avg(cpu_percent) * 100) / 100 AS avg_cpu,
           max(mem_rss) AS peak_rss, count(DISTINCT pid) AS instances
    FROM scoped GROUP BY host, name, user_name
),
ranked AS (
    SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY avg_cpu DESC NULLS LAST,
                  name ASC NULLS LAST, user_name ASC NULLS LAST) AS INTEGER) AS rank,
           name, user_name, avg_cpu, peak_rss, instances
    FROM groups
)
SELECT * FROM ranked WHERE rank <= 10
