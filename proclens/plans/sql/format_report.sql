-- CPU hogs with readable labels.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
scoped AS (SELECT * FROM store WHERE ts > 1773100800 - 300),
hogs AS (
    SELECT host, name, pid, avg(cpu_percent) AS avg_cpu, max(mem_rss) AS rss, max(ts) AS last_ts
    FROM scoped GROUP BY host, name, pid
),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY avg_cpu DESC NULLS LAST, host ASC NULLS LAST,
                                   name ASC NULLS LAST, pid ASC NULLS LAST) AS INTEGER) AS rank, *
    FROM hogs ORDER BY rank LIMIT 10
)
SELECT rank, host, pid,
       printf('%.1f', round(coalesce(avg_cpu, 0.0) * 10) / 10) || '%' AS cpu_label,
       CASE WHEN rss IS NULL OR rss = 0 THEN '0 B'
            WHEN rss < 1024 THEN CAST(rss AS VARCHAR) || ' B'
            WHEN rss < 1048576 THEN printf('%.1f', round(rss / 1024 * 10) / 10) || ' KB'
            WHEN rss < 1073741824 THEN printf('%.1f', round(rss / 1048576 * 10) / 10) || ' MB'
            ELSE printf('%.1f', round(rss / 1073741824 * 10) / 10) || ' GB' END AS rss_label,
       rss / 1048576 AS rss_mib,
       CASE WHEN name IS NULL THEN NULL ELSE name || ' (' || CAST(pid AS VARCHAR) || ')' END
           AS proc_label,
       strftime(make_timestamp(CAST(floor(last_ts) AS BIGINT) * 1000000), '%H:%M:%S') AS time_label
FROM top
